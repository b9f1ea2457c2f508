WITH matched AS (
    SELECT *, (SELECT count(*) FROM stored_profiles p WHERE p.customer_id = t.customer_id) AS matches
    FROM stored_transaction t
),
bucketed AS (
    SELECT *, CASE WHEN customer_id IS NULL THEN 'no_id' WHEN matches = 0 THEN 'no_profile'
                   WHEN matches = 1 THEN 'one_profile' ELSE 'many_profiles' END AS bucket
    FROM matched
)
SELECT bucket, count(transaction_id) AS transactions, count(DISTINCT customer_id) AS customers,
       coalesce(round(sum(exact_amount), 2), 0)::DOUBLE AS true_amount,
       coalesce(round(sum(exact_amount * matches), 2), 0)::DOUBLE AS reported_amount
FROM (SELECT unnest(['no_id', 'no_profile', 'one_profile', 'many_profiles']) AS bucket)
LEFT JOIN bucketed USING (bucket)
GROUP BY bucket
