SELECT customer_id, email, count(amount) AS transactions,
       round(sum(amount::DECIMAL(18, 9)), 2)::DOUBLE AS total_spending
FROM clean_profile LEFT JOIN clean_transaction USING (customer_id)
GROUP BY ALL
