WITH judged AS (
    SELECT customer_id, lower(trim(email, ' ')) AS address,
           CASE WHEN coalesce(address, '') IN ('', 'null') THEN 'missing'
                WHEN regexp_full_match(address, '[a-z0-9._%+-]+@[a-z0-9-]+(\.[a-z0-9-]+)+') THEN 'valid'
                ELSE 'malformed' END AS status
    FROM current_profile
)
SELECT status, CASE WHEN status = 'valid' THEN split_part(address, '@', 2) END AS domain,
       count(DISTINCT customer_id) AS customers, coalesce(round(sum(exact_amount), 2), 0)::DOUBLE AS total_spending
FROM judged LEFT JOIN stored_transaction USING (customer_id)
GROUP BY 1, 2
