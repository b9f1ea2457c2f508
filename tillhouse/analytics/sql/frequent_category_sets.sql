WITH RECURSIVE item AS MATERIALIZED (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, month_start) AS basket, category
    FROM stored_transaction
    WHERE date IS NOT NULL AND customer_id <> '' AND category <> ''
),
held(basket, members) AS (
    SELECT DISTINCT basket, []::VARCHAR[] FROM item
    UNION ALL
    SELECT basket, list_append(members, category) AS grown
    FROM held JOIN item USING (basket)
    WHERE category > coalesce(members[-1], '')
    QUALIFY count(*) OVER (PARTITION BY grown) >= greatest((SELECT max(basket) FROM item) / 200, 20)
)
SELECT array_to_string(members, '|') AS categories, len(members)::INTEGER AS set_size, count(*) AS baskets,
       count(*) / (SELECT max(basket) FROM item) AS support
FROM held
WHERE len(members) > 0
GROUP BY members
