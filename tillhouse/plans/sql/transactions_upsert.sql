SELECT *, CASE WHEN transaction_id IN (SELECT transaction_id FROM stored_transactions)
               THEN 'replaced' ELSE 'inserted' END AS action
FROM clean_transaction
UNION ALL
SELECT *, 'kept' FROM stored_transactions ANTI JOIN clean_transaction USING (transaction_id)
