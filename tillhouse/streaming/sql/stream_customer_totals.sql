SELECT customer_id, count(*) AS transactions, count(*) FILTER (amount > 1000) AS large_transactions,
       round(sum(exact_amount), 2)::DOUBLE AS total_amount
FROM transaction_winner
WHERE is_valid
GROUP BY customer_id
