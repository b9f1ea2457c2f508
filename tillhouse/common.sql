-- Relations shared by the plain SQL statements of the queries.
WITH delivered_line AS (
    SELECT object_name, feed, unnest(lines) AS line, generate_subscripts(lines, 1)::BIGINT AS line_no
    FROM (
        SELECT object_name, feed, regexp_split_to_array(regexp_replace(content, '\r?\n$', ''), '\r?\n') AS lines
        FROM source_objects
        WHERE feed IN ('profile', 'transaction')
    )
),
profile_record AS (
    SELECT file_id, line_no, landed_at,
           f[1] AS customer_id, f[2] AS first_name, f[3] AS last_name, f[4] AS email, f[5] AS signup_date,
           string_split(f[5], '-') AS parts,
           f[4] <> 'null' AND len(parts) = 3 AS is_valid,
           CASE WHEN regexp_full_match(f[5], '\d{4}-\d\d-\d\d') AND f[5] >= '0001'
                THEN try_cast(f[5] AS DATE) END AS date
    FROM (SELECT *, string_split(line, ',') AS f FROM profile_lines WHERE line_no <> 1)
    WHERE len(f) >= 5
),
profile_winner AS (
    SELECT * FROM profile_record
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id
        ORDER BY signup_date DESC, email DESC, last_name DESC, first_name DESC, file_id, line_no)
),
clean_profile AS (
    SELECT customer_id, first_name, last_name, email, signup_date, parts[1] AS year, parts[2] AS month, parts[3] AS day
    FROM profile_winner
    WHERE is_valid
),
transaction_record AS (
    SELECT file_id, line_no, landed_at,
           f[1] AS transaction_id, f[2] AS customer_id, f[3] AS transaction_date,
           f[4] AS raw_amount, f[5] AS raw_category,
           regexp_full_match(f[4], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AS is_number,
           CASE WHEN is_number AND try_cast(f[4] AS DOUBLE) BETWEEN 0 AND 1000000
                THEN try_cast(f[4] AS DOUBLE) END AS amount,
           amount::DECIMAL(18, 9) AS exact_amount,
           regexp_replace(
               regexp_replace(f[5], '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '[^a-zA-Z0-9\t-\r\x85\pZ]', '', 'g'
           ) AS category,
           amount > 1000 AS is_large_transaction,
           string_split(split_part(f[3], ' ', 1), '-') AS parts, parts[1] AS year, parts[2] AS month, parts[3] AS day,
           amount IS NOT NULL AND len(parts) >= 3 AS is_valid,
           CASE WHEN regexp_full_match(f[3], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND f[3] >= '0001'
                THEN try_cast(f[3] AS TIMESTAMP) END AS moment
    FROM (SELECT *, string_split(line, ',') AS f FROM transaction_lines WHERE line_no <> 1)
    WHERE len(f) >= 5
),
transaction_winner AS (
    SELECT * FROM transaction_record
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY raw_category DESC, transaction_date DESC, raw_amount DESC, customer_id DESC, file_id, line_no)
),
clean_transaction AS (
    SELECT transaction_id, customer_id, transaction_date, amount, category, is_large_transaction, year, month, day
    FROM transaction_winner
    WHERE is_valid
),
stored_profile AS (
    SELECT *, CASE WHEN regexp_matches(signup_date, '^\d{4}-\d\d-\d\d') AND signup_date >= '0001'
                   THEN try_cast(signup_date[:10] AS DATE) END AS date
    FROM stored_profiles
),
current_profile AS (
    SELECT * FROM stored_profiles
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id
        ORDER BY signup_date DESC, email DESC NULLS LAST, last_name DESC NULLS LAST, first_name DESC NULLS LAST,
                 year DESC, month DESC, day DESC)
),
stored_transaction AS (
    SELECT *, amount::DECIMAL(18, 9) AS exact_amount,
           CASE WHEN regexp_matches(transaction_date, '^\d{4}-\d\d-\d\d') AND transaction_date >= '0001'
                THEN try_cast(transaction_date[:10] AS DATE) END AS date,
           date_trunc('month', date)::DATE AS month_start,
           CASE WHEN date IS NOT NULL AND regexp_full_match(transaction_date[11:], ' ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN try_cast(transaction_date AS TIMESTAMP) END AS moment
    FROM stored_transactions
)
