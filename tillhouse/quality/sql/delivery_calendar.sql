WITH calendar AS (
    SELECT unnest(['profile', 'transaction']) AS feed, day::DATE AS landing_date
    FROM (SELECT unnest(generate_series(min(landed_at::DATE), max(landed_at::DATE), INTERVAL 1 DAY)) AS day
          FROM raw_files)
),
size AS (
    SELECT feed, file_id, count(*) AS lines
    FROM (SELECT 'profile' AS feed, * FROM profile_lines UNION ALL SELECT 'transaction', * FROM transaction_lines)
    WHERE line_no <> 1
    GROUP BY ALL
),
daily AS (
    SELECT feed, landing_date, count(file_id) AS files, count(file_id) - count(lines) AS empty_files,
           coalesce(sum(lines), 0)::BIGINT AS data_lines
    FROM calendar
    LEFT JOIN (SELECT *, landed_at::DATE AS landing_date FROM raw_files) USING (feed, landing_date)
    LEFT JOIN size USING (feed, file_id)
    GROUP BY feed, landing_date
)
SELECT *, (landing_date - max(landing_date) FILTER (files > 0) OVER (PARTITION BY feed ORDER BY landing_date))::INTEGER
          AS days_since_delivery
FROM daily
