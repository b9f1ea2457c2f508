WITH member AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, date_trunc('month', min(date))::DATE AS cohort_month
          FROM stored_profile GROUP BY customer_id)
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       round(sum(exact_amount), 2)::DOUBLE AS total_amount
FROM member JOIN stored_transaction USING (customer_id)
WHERE month_start >= cohort_month
GROUP BY 1, 2, 3
