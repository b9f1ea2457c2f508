SELECT transaction_id,
       concat_ws(',',
                 CASE WHEN old.customer_id IS DISTINCT FROM new.customer_id THEN 'customer_id' END,
                 CASE WHEN old.transaction_date IS DISTINCT FROM new.transaction_date THEN 'transaction_date' END,
                 CASE WHEN old.amount <> new.amount THEN 'amount' END,
                 CASE WHEN old.category IS DISTINCT FROM new.category THEN 'category' END) AS changed_fields,
       old.customer_id AS old_customer_id, new.customer_id AS new_customer_id,
       old.transaction_date AS old_transaction_date, new.transaction_date AS new_transaction_date,
       old.amount AS old_amount, new.amount AS new_amount,
       old.category AS old_category, new.category AS new_category
FROM stored_transactions AS old JOIN clean_transaction AS new USING (transaction_id)
WHERE changed_fields <> ''
