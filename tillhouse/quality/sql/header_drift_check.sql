WITH header AS (
    SELECT feed, file_id,
           [lower(trim(name, ' ')) FOR name IN string_split(regexp_replace(line, '^\x{FEFF}', ''), ',')] AS names,
           CASE feed WHEN 'profile' THEN ['customer_id', 'first_name', 'last_name', 'email', 'signup_date']
                     ELSE ['transaction_id', 'customer_id', 'transaction_date', 'amount', 'category'] END AS expected
    FROM (SELECT 'profile' AS feed, * FROM profile_lines UNION ALL SELECT 'transaction', * FROM transaction_lines)
    WHERE line_no = 1
),
compared AS (
    SELECT *, [name FOR name IN expected IF NOT list_contains(names, name)] AS missing FROM header
)
SELECT file_id, feed,
       CASE WHEN names IS NULL THEN 'empty'
            WHEN names = expected THEN 'ok'
            WHEN names[:5] = expected THEN 'extra_columns'
            WHEN len(missing) = 0 THEN 'reordered'
            WHEN len(missing) < 5 THEN 'missing_columns'
            ELSE 'no_header' END AS status,
       CASE WHEN names IS NOT NULL THEN coalesce(array_to_string(missing, ','), '') END AS missing_names
FROM raw_files LEFT JOIN compared USING (feed, file_id)
WHERE feed IN ('profile', 'transaction')
