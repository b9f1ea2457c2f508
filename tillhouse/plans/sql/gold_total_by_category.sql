SELECT category, round(sum(exact_amount), 2)::DOUBLE AS total_amount
FROM stored_transaction
GROUP BY category
