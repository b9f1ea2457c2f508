SELECT moment::DATE AS business_date, category, count(*) AS transactions,
       round(sum(exact_amount), 2)::DOUBLE AS total_amount
FROM (
    SELECT * FROM transaction_record
    WHERE amount IS NOT NULL AND landed_at <= moment + INTERVAL 72 HOUR
    QUALIFY 1 = row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, file_id, line_no)
)
GROUP BY 1, 2
