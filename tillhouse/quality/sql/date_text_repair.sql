WITH shaped AS (
    SELECT *, regexp_extract(
        trim(transaction_date, ' '),
        '^(\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?|\d\d-\d\d-\d{4})(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d))?$',
        ['date', 'time']) AS text
    FROM transaction_record
),
parsed AS (
    SELECT *, CASE WHEN text.date LIKE '%0000%' THEN NULL
                   WHEN text.date LIKE '__-%' THEN try_strptime(text.date, '%d-%m-%Y')
                   ELSE try_strptime(replace(text.date, '/', '-'), '%Y-%m-%d')
              END + coalesce(try_cast(nullif(text.time, '') AS INTERVAL), INTERVAL 0 SECOND) AS occurred_at
    FROM shaped
)
SELECT file_id, line_no, transaction_date, occurred_at,
       CASE WHEN moment IS NOT NULL THEN 'standard' WHEN occurred_at IS NOT NULL THEN 'repaired'
            ELSE 'unreadable' END AS status
FROM parsed
