WITH quartile AS (
    SELECT category, list_sort(list(amount))[ceil(count(*) / 4)::BIGINT] AS q1,
           list_sort(list(amount))[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM stored_transactions
    GROUP BY category
)
SELECT transaction_id, t.category, amount, is_large_transaction, q1, q3
FROM stored_transaction t JOIN quartile q ON t.category IS NOT DISTINCT FROM q.category
WHERE round(exact_amount, 2) > 4 * round(q3::DECIMAL(18, 9), 2) - 3 * round(q1::DECIMAL(18, 9), 2)
