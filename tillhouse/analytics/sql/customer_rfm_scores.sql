WITH buyer AS (
    SELECT customer_id, max(date) AS last_purchase, count(*) AS transactions,
           round(sum(exact_amount), 2)::DOUBLE AS total_amount
    FROM stored_transaction
    WHERE date IS NOT NULL AND customer_id <> ''
    GROUP BY customer_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER ())::INTEGER AS recency_score,
          (1 + 5 * (rank() OVER (ORDER BY transactions) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
          (1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM buyer
