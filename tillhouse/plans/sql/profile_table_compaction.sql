SELECT * FROM current_profile JOIN (
    SELECT customer_id, count(*) AS rows_before, count(DISTINCT stored_profiles) AS versions_before
    FROM stored_profiles
    GROUP BY customer_id
) USING (customer_id)
