SELECT transaction_id, count(*) AS copies, count(DISTINCT file_id) AS files,
       count(DISTINCT [customer_id, transaction_date, raw_amount, raw_category]) AS versions,
       concat_ws(',', CASE WHEN count(DISTINCT customer_id) > 1 THEN 'customer_id' END,
                      CASE WHEN count(DISTINCT transaction_date) > 1 THEN 'transaction_date' END,
                      CASE WHEN count(DISTINCT raw_amount) > 1 THEN 'amount' END,
                      CASE WHEN count(DISTINCT raw_category) > 1 THEN 'category' END) AS differing_fields
FROM transaction_record
GROUP BY transaction_id
HAVING copies > 1
