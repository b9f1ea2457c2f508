WITH both_times AS (
    SELECT customer_id, amount, false AS is_after FROM stored_transactions
    UNION ALL
    SELECT customer_id, amount, true FROM stored_transactions ANTI JOIN clean_transaction USING (transaction_id)
    UNION ALL
    SELECT customer_id, amount, true FROM clean_transaction
)
SELECT customer_id,
       round(sum(amount::DECIMAL(18, 9)) FILTER (NOT is_after), 2)::DOUBLE AS previous_total,
       round(sum(amount::DECIMAL(18, 9)) FILTER (is_after), 2)::DOUBLE AS total_amount,
       count(*) FILTER (is_after) AS transactions
FROM both_times
GROUP BY customer_id
