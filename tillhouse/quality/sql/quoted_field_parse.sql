WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),){5,}') THEN [
                  CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                  FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^,"]*),', 1)[:5]
              ] END AS f
    FROM profile_lines
    WHERE line_no <> 1
)
SELECT file_id, line_no,
       CASE WHEN f IS NULL THEN 'malformed' WHEN f = string_split(line, ',')[:5] THEN 'same'
            ELSE 'repaired' END AS status,
       f[1] AS customer_id, f[2] AS first_name, f[3] AS last_name, f[4] AS email, f[5] AS signup_date
FROM parsed
