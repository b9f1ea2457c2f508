WITH state AS (
    SELECT * FROM profile_record
    WHERE customer_id <> '' AND email <> 'null' AND date IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY customer_id, date ORDER BY email DESC, last_name DESC, first_name DESC)
),
change AS (
    SELECT * FROM state
    QUALIFY [first_name, last_name, email]
        IS DISTINCT FROM lag([first_name, last_name, email]) OVER (PARTITION BY customer_id ORDER BY date)
)
SELECT customer_id, (row_number() OVER w)::INTEGER AS version, first_name, last_name, email,
       date AS valid_from, lead(date) OVER w AS valid_to, lead(date) OVER w IS NULL AS is_current
FROM change
WINDOW w AS (PARTITION BY customer_id ORDER BY date)
