WITH spent AS (
    SELECT category, customer_id, count(*) AS transactions, round(sum(exact_amount), 2)::DOUBLE AS total_amount
    FROM stored_transaction
    WHERE customer_id <> '' AND category <> ''
    GROUP BY ALL
)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY total_amount DESC, customer_id))::INTEGER AS place,
       customer_id, first_name, last_name, transactions, total_amount
FROM spent LEFT JOIN current_profile USING (customer_id)
QUALIFY place <= 10
