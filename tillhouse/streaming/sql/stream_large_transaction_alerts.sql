SELECT transaction_id, customer_id, amount, landed_at AS alerted_at, signup_date IS NOT NULL AS has_profile, email
FROM transaction_record LEFT JOIN current_profile USING (customer_id)
WHERE amount > 1000
QUALIFY 1 = row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, file_id, line_no)
