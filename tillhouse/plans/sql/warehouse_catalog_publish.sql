WITH published AS (
    SELECT 'profiles' AS table_name, to_json(stored_profiles) AS record FROM stored_profiles
    UNION ALL
    SELECT 'transactions', to_json(stored_transactions) FROM stored_transactions
    UNION ALL
    SELECT 'customer_totals', to_json({customer_id: customer_id, total_amount: round(sum(exact_amount), 2)})
    FROM stored_transaction GROUP BY customer_id
    UNION ALL
    SELECT 'category_totals', to_json({category: category, total_amount: round(sum(exact_amount), 2)})
    FROM stored_transaction GROUP BY category
    UNION ALL
    SELECT 'customer_spending', to_json(spending) FROM (
        SELECT p.*, round(sum(t.exact_amount), 2) AS total_spending
        FROM stored_profiles p LEFT JOIN stored_transaction t USING (customer_id) GROUP BY ALL
    ) AS spending
),
declared AS (
    SELECT unnest(['profiles', 'customer_spending']) AS table_name, column_name, column_type
    FROM (DESCRIBE stored_profiles)
    UNION ALL
    SELECT 'transactions', column_name, column_type FROM (DESCRIBE stored_transactions)
    UNION ALL
    VALUES ('customer_totals', 'customer_id', 'VARCHAR'), ('customer_totals', 'total_amount', 'DOUBLE'),
           ('category_totals', 'category', 'VARCHAR'), ('category_totals', 'total_amount', 'DOUBLE'),
           ('customer_spending', 'total_spending', 'DOUBLE')
)
SELECT table_name, column_name, replace(lower(column_type), 'varchar', 'string') AS data_type,
       count(record) AS row_count, count(record) - count(record ->> column_name) AS null_count,
       round(sum(CASE WHEN column_type = 'DOUBLE' THEN (record ->> column_name)::DECIMAL(28, 9) END), 2)::DOUBLE
           AS column_sum
FROM declared LEFT JOIN published USING (table_name)
GROUP BY ALL
