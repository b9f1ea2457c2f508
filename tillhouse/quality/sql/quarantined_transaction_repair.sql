WITH spelled AS (
    SELECT *, trim(transaction_date, ' ') AS text,
           regexp_full_match(text, '(\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?|\d\d-\d\d-\d{4})'
                                   || '([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AS is_known_spelling,
           try_cast(regexp_replace(translate(text, '/T', '- '), '^(\d\d)-(\d\d)-(\d{4})', '\3-\2-\1')
                    AS TIMESTAMP) AS parsed
    FROM transaction_winner
    WHERE NOT is_valid AND (NOT is_number OR amount IS NOT NULL)
),
mended AS (
    SELECT *, trim(raw_amount, ' "$') AS amount_text,
           CASE WHEN is_known_spelling AND year(parsed) >= 1 THEN strftime(parsed, '%Y-%m-%d %H:%M:%S')
                ELSE transaction_date END AS date_text,
           string_split(split_part(date_text, ' ', 1), '-') AS date_parts
    FROM spelled
)
SELECT transaction_id, customer_id, date_text AS transaction_date, try_cast(amount_text AS DOUBLE) AS amount, category,
       try_cast(amount_text AS DOUBLE) > 1000 AS is_large_transaction,
       date_parts[1] AS year, date_parts[2] AS month, date_parts[3] AS day,
       concat_ws(',', CASE WHEN date_text <> mended.transaction_date THEN 'transaction_date' END,
                      CASE WHEN amount_text <> raw_amount THEN 'amount' END) AS repaired_fields
FROM mended
WHERE regexp_full_match(amount_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
  AND try_cast(amount_text AS DOUBLE) BETWEEN 0 AND 1000000
  AND len(date_parts) >= 3
