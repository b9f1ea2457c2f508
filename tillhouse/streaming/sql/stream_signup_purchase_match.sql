SELECT p.customer_id, p.date AS signup_date, count(DISTINCT transaction_id) AS purchases,
       min(moment) AS first_purchase_at
FROM (SELECT DISTINCT customer_id, date FROM profile_record WHERE customer_id <> '' AND date IS NOT NULL) p
LEFT JOIN transaction_record t
    ON t.customer_id = p.customer_id AND t.amount IS NOT NULL AND t.moment::DATE - p.date BETWEEN 0 AND 6
GROUP BY 1, 2
