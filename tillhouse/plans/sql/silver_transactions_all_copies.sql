SELECT transaction_id, customer_id, transaction_date, amount, category, is_large_transaction, year, month, day
FROM transaction_record
WHERE is_valid
