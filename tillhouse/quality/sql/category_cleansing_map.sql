SELECT raw_category, category, count(*) AS line_count, count(*) OVER (PARTITION BY category) AS spellings
FROM transaction_record
GROUP BY raw_category, category
