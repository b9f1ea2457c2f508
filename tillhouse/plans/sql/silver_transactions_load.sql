SELECT * FROM clean_transaction
