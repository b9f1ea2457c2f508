WITH account AS (
    SELECT customer_id, lower(trim(first_name, ' ')) AS given, lower(trim(last_name, ' ')) AS family,
           CASE WHEN email LIKE '%@%' THEN lower(trim(email, ' ')) END AS address
    FROM current_profile
    WHERE given <> '' AND family <> ''
)
SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, (a.given <> b.given)::INTEGER AS distance,
       coalesce(a.address = b.address, false) AS same_email
FROM account a JOIN account b ON a.family = b.family AND a.customer_id < b.customer_id
-- DuckDB's levenshtein counts bytes, so the edit is spelled out in code points.
WHERE list_bool_or([
    left(a.given, i) = left(b.given, i)
    AND (a.given[i + 2:] IN (b.given[i + 2:], b.given[i + 1:]) OR a.given[i + 1:] = b.given[i + 2:])
    FOR i IN range(length(a.given) + 1)
])
