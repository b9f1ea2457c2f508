WITH trace AS (
    SELECT 'profile' AS kind, customer_id AS id, signup_date AS day, 0::DECIMAL(18, 9) AS amount FROM stored_profiles
    UNION ALL
    SELECT 'profile line', string_split(line, ',')[1], string_split(line, ',')[5], 0 FROM profile_lines
    UNION ALL
    SELECT 'transaction line', string_split(line, ',')[2], string_split(line, ',')[3], 0 FROM transaction_lines
    UNION ALL
    SELECT 'transaction', customer_id, transaction_date, exact_amount FROM stored_transaction
)
SELECT ltrim(trim(id, ' '), '0') AS customer_id,
       max(CASE WHEN regexp_matches(day, '^\d{4}-\d\d-\d\d') AND day >= '0001'
                THEN try_cast(day[:10] AS DATE) END) AS last_active,
       count(*) FILTER (kind = 'profile') AS profiles_deleted,
       count(*) FILTER (kind = 'profile line') AS profile_lines_deleted,
       count(*) FILTER (kind = 'transaction line') AS transaction_lines_deleted,
       count(*) FILTER (kind = 'transaction') AS transactions_detached,
       round(sum(amount), 2)::DOUBLE AS detached_amount
FROM trace
GROUP BY customer_id
HAVING customer_id <> '' AND last_active < DATE '2024-01-01'
