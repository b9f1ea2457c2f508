SELECT transaction_id, customer_id, transaction_date, amount, category, is_large_transaction, year, month, day
FROM (SELECT *, try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS parsed FROM transaction_record)
WHERE parsed IS NOT NULL
  AND transaction_date >= '0001'
  AND regexp_full_match(transaction_date, '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
QUALIFY amount IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY customer_id
    ORDER BY parsed DESC, transaction_id, raw_category DESC, raw_amount DESC, transaction_date DESC)
