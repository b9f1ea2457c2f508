WITH active AS (
    SELECT DISTINCT customer_id, month_start, month_start = min(month_start) OVER (PARTITION BY customer_id) AS is_new
    FROM stored_transaction
    WHERE date IS NOT NULL AND customer_id <> ''
),
carried AS (
    SELECT customer_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS was_active FROM active
)
SELECT month_start, count(is_new) AS active_customers, count(*) FILTER (is_new) AS new_customers,
       count(is_new) FILTER (was_active) AS retained_customers,
       count(*) FILTER (NOT is_new AND was_active IS NULL) AS returning_customers,
       count(*) FILTER (is_new IS NULL) AS lapsed_customers
FROM active FULL JOIN carried USING (customer_id, month_start)
WHERE month_start <= (SELECT max(month_start) FROM active)
GROUP BY month_start
