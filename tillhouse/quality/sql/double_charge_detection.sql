SELECT transaction_id, lag(transaction_id) OVER w AS previous_transaction_id, customer_id, amount,
       date_diff('second', lag(moment) OVER w, moment) AS gap_seconds
FROM stored_transaction
WHERE moment IS NOT NULL AND customer_id <> '' AND amount > 0
WINDOW w AS (PARTITION BY customer_id, amount, category ORDER BY moment, transaction_id)
QUALIFY gap_seconds <= 120
