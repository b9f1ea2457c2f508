WITH described(table_name, names) AS (
    VALUES ('stored_profiles',
            ['customer_id', 'first_name', 'last_name', 'email', 'signup_date', 'year', 'month', 'day']),
           ('stored_transactions',
            ['transaction_id', 'customer_id', 'transaction_date', 'category', 'year', 'month', 'day'])
),
cell AS (
    SELECT table_name, unnest(names) AS column_name, unnest(cells) AS v, cells IS NOT NULL AS is_row
    FROM described LEFT JOIN (
        SELECT 'stored_profiles' AS table_name,
               [customer_id, first_name, last_name, email, signup_date, year, month, day] AS cells
        FROM stored_profiles
        UNION ALL
        SELECT 'stored_transactions', [transaction_id, customer_id, transaction_date, category, year, month, day]
        FROM stored_transactions
    ) USING (table_name)
)
SELECT table_name, column_name, count(*) FILTER (is_row) AS row_count,
       count(*) FILTER (is_row AND v IS NULL) AS null_count, count(*) FILTER (v = '') AS empty_count,
       count(DISTINCT v) AS distinct_count, min(v) AS min_value, max(v) AS max_value,
       max(length(v))::INTEGER AS max_length, first(v ORDER BY n DESC, v) AS top_value, max(n) AS top_count
FROM (SELECT *, count(v) OVER (PARTITION BY table_name, column_name, v) AS n FROM cell)
GROUP BY table_name, column_name
