WITH line AS (
    SELECT 'profile' AS feed, file_id FROM profile_lines WHERE line_no <> 1
    UNION ALL
    SELECT 'transaction', file_id FROM transaction_lines WHERE line_no <> 1
),
day AS (
    SELECT unnest(generate_series(min(landed_at::DATE), max(landed_at::DATE), INTERVAL 1 DAY))::DATE AS landing_date
    FROM raw_files
),
volume AS (
    SELECT feed, landing_date, count(file_id) AS data_lines
    FROM (SELECT unnest(['profile', 'transaction']) AS feed, landing_date FROM day)
    LEFT JOIN (SELECT *, landed_at::DATE AS landing_date FROM line JOIN raw_files USING (feed, file_id))
        USING (feed, landing_date)
    GROUP BY ALL
)
SELECT *, CASE WHEN data_lines = 0 THEN 'silent'
               WHEN data_lines * 3 < usual_lines THEN 'low'
               WHEN data_lines > usual_lines * 3 THEN 'high' END AS alert
FROM (
    SELECT this.*, CASE WHEN count(earlier.feed) >= 3 THEN median(earlier.data_lines) END AS usual_lines
    FROM volume AS this LEFT JOIN volume AS earlier
        ON this.feed = earlier.feed AND this.landing_date - earlier.landing_date IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL
)
WHERE alert IS NOT NULL
