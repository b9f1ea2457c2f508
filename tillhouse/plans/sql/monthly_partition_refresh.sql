WITH fate AS (
    SELECT transaction_date, amount, true AS is_before,
           transaction_id NOT IN (SELECT transaction_id FROM clean_transaction) AS is_after
    FROM stored_transactions
    UNION ALL
    SELECT transaction_date, amount, false, true FROM clean_transaction
)
SELECT CASE WHEN regexp_matches(transaction_date, '^\d{4}-\d\d-\d\d') AND transaction_date >= '0001'
                 AND try_cast(transaction_date[:10] AS DATE) IS NOT NULL
            THEN transaction_date[:7] ELSE 'undated' END AS month,
       count(*) FILTER (is_before) AS rows_before,
       count(*) FILTER (is_after) AS rows_after,
       coalesce(round(sum(amount::DECIMAL(18, 9)) FILTER (is_after), 2), 0)::DOUBLE AS total_amount,
       bool_or(is_before <> is_after) AS rewritten
FROM fate
GROUP BY 1
