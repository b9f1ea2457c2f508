WITH first_seen AS (
    SELECT landed_at::DATE AS landing_date,
           CASE WHEN regexp_matches(transaction_date, '^\d{4}-\d\d-\d\d') AND transaction_date >= '0001'
                THEN landing_date - try_cast(transaction_date[:10] AS DATE) END AS delay
    FROM transaction_record
    QUALIFY 1 = row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, file_id, line_no)
)
SELECT landing_date,
       CASE WHEN delay > 30 THEN 'older' WHEN delay >= 8 THEN 'month' WHEN delay >= 2 THEN 'week'
            WHEN delay >= 0 THEN 'on_time' WHEN delay < 0 THEN 'future' ELSE 'undated' END AS band,
       count(*) AS transactions, max(delay)::INTEGER AS max_delay_days
FROM first_seen
GROUP BY 1, 2
