WITH newest AS (
    SELECT * FROM transaction_record
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY transaction_date DESC, raw_category DESC, raw_amount DESC, customer_id DESC)
)
SELECT transaction_id,
       c.transaction_date AS current_date_text, c.raw_category AS current_category,
       CASE WHEN c.is_valid THEN c.amount END AS current_amount,
       n.transaction_date AS newest_date_text, n.raw_category AS newest_category,
       CASE WHEN n.is_valid THEN n.amount END AS newest_amount
FROM transaction_winner c JOIN newest n USING (transaction_id)
WHERE [c.customer_id, c.transaction_date, c.raw_amount, c.raw_category]
   <> [n.customer_id, n.transaction_date, n.raw_amount, n.raw_category]
