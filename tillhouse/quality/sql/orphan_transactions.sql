SELECT customer_id, count(*) AS transactions, round(sum(exact_amount), 2)::DOUBLE AS total_amount,
       (SELECT min(p.customer_id) FROM stored_profiles p
        WHERE ltrim(trim(p.customer_id, ' '), '0') = nullif(ltrim(trim(t.customer_id, ' '), '0'), ''))
           AS likely_customer_id
FROM stored_transaction t
WHERE customer_id <> '' AND customer_id NOT IN (SELECT customer_id FROM stored_profiles)
GROUP BY customer_id
