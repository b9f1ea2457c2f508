WITH record AS (
    SELECT feed, string_split(line, ',') AS f FROM delivered_line WHERE line_no > 1 AND len(f) >= 5
),
profile AS (
    SELECT f[1] AS customer_id, f[2] AS first_name, f[3] AS last_name, f[4] AS email, f[5] AS signup_date,
           split_part(f[5], '-', 1) AS year, split_part(f[5], '-', 2) AS month, split_part(f[5], '-', 3) AS day
    FROM record
    WHERE feed = 'profile'
    QUALIFY 1 = row_number() OVER (PARTITION BY f[1] ORDER BY f[5] DESC, f[4] DESC, f[3] DESC, f[2] DESC)
        AND f[4] <> 'null' AND len(string_split(f[5], '-')) = 3
),
purchase AS (
    SELECT f[2] AS customer_id, try_cast(f[4] AS DOUBLE) AS amount
    FROM record
    WHERE feed = 'transaction'
    QUALIFY 1 = row_number() OVER (PARTITION BY f[1] ORDER BY f[5] DESC, f[3] DESC, f[4] DESC, f[2] DESC)
        AND regexp_full_match(f[4], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND amount BETWEEN 0 AND 1000000
        AND len(string_split(split_part(f[3], ' ', 1), '-')) >= 3
)
SELECT profile.*, round(sum(amount::DECIMAL(18, 9)), 2)::DOUBLE AS total_spending
FROM profile LEFT JOIN purchase USING (customer_id)
GROUP BY ALL
