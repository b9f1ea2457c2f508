SELECT CASE grouping(year, month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, month, day, count(*) AS transactions, coalesce(round(sum(exact_amount), 2), 0)::DOUBLE AS total_amount,
       count(*) FILTER (is_large_transaction) AS large_transactions,
       coalesce(round(sum(exact_amount) FILTER (is_large_transaction), 2), 0)::DOUBLE AS large_amount,
       count(DISTINCT nullif(customer_id, '')) AS customers
FROM stored_transaction
GROUP BY ROLLUP (year, month, day)
