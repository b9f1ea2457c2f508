SELECT customer_id, time_bucket(INTERVAL 15 MINUTE, moment) - to_minutes(earlier) AS window_start,
       count(*) AS transactions, round(sum(exact_amount), 2)::DOUBLE AS total_amount
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM stored_transaction)
WHERE moment IS NOT NULL AND customer_id <> '' AND amount <= 1000
GROUP BY 1, 2
HAVING transactions >= 3 AND total_amount > 1000
