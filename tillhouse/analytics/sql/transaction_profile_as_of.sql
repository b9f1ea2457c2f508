SELECT t.transaction_id, t.customer_id,
       CASE WHEN p.date IS NOT NULL THEN 'matched'
            WHEN t.date IS NULL THEN 'undated'
            WHEN t.customer_id IN (SELECT customer_id FROM stored_profile WHERE date IS NOT NULL) THEN 'before_signup'
            ELSE 'no_profile' END AS status,
       p.date AS profile_date, p.email, p.last_name
FROM stored_transaction t LEFT JOIN stored_profile p ON p.customer_id = t.customer_id AND p.date <= t.date
QUALIFY 1 = row_number() OVER (
    PARTITION BY t.transaction_id ORDER BY p.date DESC, p.email DESC NULLS LAST, p.last_name DESC NULLS LAST)
