WITH waited AS (
    SELECT signup, min(t.date - signup) AS wait
    FROM (SELECT customer_id, min(date) AS signup FROM stored_profile WHERE date IS NOT NULL GROUP BY customer_id) s
    LEFT JOIN stored_transaction t ON t.customer_id = s.customer_id AND t.date >= signup
    GROUP BY s.customer_id, signup
)
SELECT date_trunc('month', signup)::DATE AS signup_month, count(*) AS customers, count(wait) AS buyers,
       count(*) FILTER (wait <= 7) AS buyers_7_days, count(*) FILTER (wait <= 30) AS buyers_30_days,
       median(wait::DOUBLE) AS median_wait_days
FROM waited
GROUP BY 1
