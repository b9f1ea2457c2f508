WITH item AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS holders
    FROM (
        SELECT DISTINCT customer_id, date, category
        FROM stored_transaction WHERE date IS NOT NULL AND customer_id <> '' AND category <> ''
    )
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS baskets,
       baskets / a.holders AS confidence_a_to_b, baskets / b.holders AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT (customer_id, date)) FROM item) / (a.holders * b.holders) AS lift
FROM item a JOIN item b ON a.customer_id = b.customer_id AND a.date = b.date AND a.category < b.category
GROUP BY a.category, b.category, a.holders, b.holders
HAVING baskets >= 2
