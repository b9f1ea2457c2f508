SELECT transaction_id, customer_id, transaction_date, amount, category, is_large_transaction, year, month, day
FROM transaction_record
QUALIFY is_valid AND 1 = row_number() OVER (
    PARTITION BY transaction_id ORDER BY transaction_date DESC, raw_category DESC, raw_amount DESC, customer_id DESC)
