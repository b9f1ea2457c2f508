WITH RECURSIVE trimmed(category, transactions, amounts) AS (
    SELECT category, count(*), list(amount) FROM stored_transactions GROUP BY category
    UNION ALL
    SELECT category, transactions, [x FOR x IN amounts IF abs(x - mean) <= 3 * deviation + 1e-9] AS remaining
    FROM (SELECT *, list_avg(amounts) AS mean, list_stddev_pop(amounts) AS deviation FROM trimmed)
    WHERE greatest(list_max(amounts) - mean, mean - list_min(amounts)) > 3 * deviation + 1e-9
)
SELECT category, transactions, len(amounts) AS kept, list_avg(amounts) AS mean_amount,
       list_min(amounts) AS min_kept, list_max(amounts) AS max_kept
FROM trimmed
QUALIFY 1 = row_number() OVER (PARTITION BY category ORDER BY len(amounts))
