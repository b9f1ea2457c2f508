WITH published AS (
    SELECT date, count(*) AS transactions, round(sum(exact_amount), 2)::DOUBLE AS total
    FROM stored_transaction
    GROUP BY date
),
merged AS (
    SELECT date, exact_amount FROM stored_transaction ANTI JOIN clean_transaction USING (transaction_id)
    UNION ALL
    SELECT CASE WHEN regexp_matches(transaction_date, '^\d{4}-\d\d-\d\d') AND transaction_date >= '0001'
                THEN try_cast(transaction_date[:10] AS DATE) END,
           exact_amount
    FROM transaction_winner
    WHERE is_valid
),
restated AS (
    SELECT date, count(*) AS transactions, round(sum(exact_amount), 2)::DOUBLE AS total FROM merged GROUP BY date
)
SELECT published.date AS business_date,
       published.transactions AS published_transactions, coalesce(restated.transactions, 0) AS restated_transactions,
       published.total AS published_total, coalesce(restated.total, 0) AS restated_total
FROM published LEFT JOIN restated ON published.date IS NOT DISTINCT FROM restated.date
WHERE published_transactions <> restated_transactions OR published_total <> restated_total
