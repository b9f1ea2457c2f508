WITH RECURSIVE held AS MATERIALIZED (
    SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address FROM stored_profiles WHERE email LIKE '%@%'
),
reach(customer_id, other) AS (
    SELECT customer_id, customer_id FROM stored_profiles
    UNION
    SELECT reach.customer_id, b.customer_id
    FROM reach JOIN held a ON a.customer_id = reach.other JOIN held b USING (address)
),
spent AS (
    SELECT customer_id AS other, sum(exact_amount) AS total FROM stored_transaction GROUP BY 1
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size, round(sum(total), 2)::DOUBLE AS cluster_spending
FROM reach LEFT JOIN spent USING (other)
GROUP BY customer_id
