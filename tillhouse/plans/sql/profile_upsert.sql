WITH decided AS (
    SELECT customer_id,
           CASE WHEN old.signup_date IS NULL THEN 'inserted'
                WHEN new.signup_date IS NULL THEN 'kept'
                WHEN new.signup_date >= old.signup_date THEN 'replaced'
                ELSE 'stale' END AS action
    FROM current_profile AS old FULL JOIN clean_profile AS new USING (customer_id)
)
SELECT customer_id, first_name, last_name, email, signup_date, action
FROM clean_profile JOIN decided USING (customer_id) WHERE action IN ('inserted', 'replaced')
UNION ALL
SELECT customer_id, first_name, last_name, email, signup_date, action
FROM current_profile JOIN decided USING (customer_id) WHERE action IN ('kept', 'stale')
