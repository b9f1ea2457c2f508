WITH spent AS (
    SELECT customer_id, count(*) AS transactions, round(sum(exact_amount), 2)::DOUBLE AS total_spending,
           (list(transaction_id ORDER BY moment DESC, transaction_id) FILTER (moment IS NOT NULL))[:5] AS latest
    FROM stored_transaction
    GROUP BY customer_id
),
liked AS (
    SELECT customer_id, list(category ORDER BY total DESC, category)[:3] AS favourites
    FROM (
        SELECT customer_id, category, round(sum(exact_amount), 2) AS total
        FROM stored_transaction WHERE category <> '' GROUP BY ALL
    )
    GROUP BY customer_id
)
SELECT customer_id, email, coalesce(transactions, 0) AS transactions, total_spending,
       coalesce(favourites, []) AS top_categories, coalesce(latest, []) AS latest_transaction_ids
FROM current_profile LEFT JOIN spent USING (customer_id) LEFT JOIN liked USING (customer_id)
