WITH marked AS (
    SELECT *,
        coalesce(date_diff('second', lag(moment) OVER (PARTITION BY customer_id ORDER BY moment), moment) > 1800,
                 true) AS opens
    FROM stored_transaction
    WHERE moment IS NOT NULL AND customer_id <> ''
)
SELECT customer_id, visit_number, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS transactions,
       count(DISTINCT category) AS categories, round(sum(exact_amount), 2)::DOUBLE AS total_amount
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY moment) AS visit_number FROM marked)
GROUP BY customer_id, visit_number
