WITH spent AS (
    SELECT customer_id, round(sum(exact_amount), 2) AS total
    FROM current_profile LEFT JOIN stored_transaction USING (customer_id)
    GROUP BY customer_id
)
SELECT customer_id, total::DOUBLE AS total_spending, rank() OVER w AS spending_rank,
       CASE WHEN total IS NOT NULL
            THEN (sum(total) OVER w)::DOUBLE / nullif(sum(total) OVER (), 0)::DOUBLE END AS cumulative_share
FROM spent
WINDOW w AS (ORDER BY total DESC NULLS LAST)
