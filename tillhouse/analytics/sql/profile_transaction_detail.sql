SELECT customer_id, first_name, last_name, email, signup_date, transaction_id, transaction_date, amount, category
FROM current_profile LEFT JOIN stored_transactions USING (customer_id)
