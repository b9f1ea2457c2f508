WITH ranked AS (
    SELECT *, rank() OVER (
        PARTITION BY customer_id ORDER BY signup_date DESC, email DESC, last_name DESC, first_name DESC) AS place
    FROM profile_record
)
SELECT DISTINCT customer_id, first_name, last_name, email, signup_date, place > 1 AS rescued
FROM ranked
WHERE is_valid
QUALIFY place = min(place) OVER (PARTITION BY customer_id)
