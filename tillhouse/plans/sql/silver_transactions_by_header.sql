WITH header AS (
    SELECT file_id, [lower(trim(name, ' ')) FOR name IN string_split(ltrim(line, chr(65279)), ',')] AS names,
           [list_position(names, field)
            FOR field IN ['transaction_id', 'customer_id', 'transaction_date', 'amount', 'category']] AS positions
    FROM transaction_lines
    WHERE line_no = 1
),
record AS (
    SELECT [string_split(line, ',')[at_]
            FOR at_ IN CASE WHEN list_count(positions) = 5 THEN positions ELSE [1, 2, 3, 4, 5] END] AS f
    FROM transaction_lines LEFT JOIN header USING (file_id)
    WHERE (line_no <> 1 OR list_count(positions) = 0) AND list_count(f) = 5
)
SELECT f[1] AS transaction_id, f[2] AS customer_id, f[3] AS transaction_date, try_cast(f[4] AS DOUBLE) AS amount,
       regexp_replace(f[5], '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$|[^a-zA-Z0-9\t-\r\x85\pZ]', '', 'g') AS category,
       amount > 1000 AS is_large_transaction, parts[1] AS year, parts[2] AS month, parts[3] AS day
FROM (SELECT f, string_split(split_part(f[3], ' ', 1), '-') AS parts FROM record)
QUALIFY 1 = row_number() OVER (PARTITION BY f[1] ORDER BY f[5] DESC, f[3] DESC, f[4] DESC, f[2] DESC)
    AND regexp_full_match(f[4], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    AND amount BETWEEN 0 AND 1000000
    AND len(parts) >= 3
