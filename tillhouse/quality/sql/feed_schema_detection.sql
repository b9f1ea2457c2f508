WITH cell AS (
    SELECT feed, file_id, unnest([1, 2, 3, 4, 5]) AS field_position, unnest(string_split(line, ',')[:5]) AS v
    FROM (SELECT 'profile' AS feed, * FROM profile_lines UNION ALL SELECT 'transaction', * FROM transaction_lines)
    WHERE line_no <> 1 AND len(string_split(line, ',')) >= 5
),
typed AS (
    SELECT *, CASE WHEN v = '' THEN NULL
                   WHEN regexp_full_match(v, '[+-]?\d{1,18}') THEN 'bigint'
                   WHEN regexp_full_match(v, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN 'double'
                   WHEN v < '0001' OR try_cast(v[:10] AS DATE) IS NULL THEN 'string'
                   WHEN regexp_full_match(v, '\d{4}-\d\d-\d\d') THEN 'date'
                   WHEN regexp_full_match(v, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN 'timestamp'
                   ELSE 'string' END AS kind
    FROM cell
)
SELECT feed, file_id, field_position, count(kind) AS value_count,
       CASE WHEN min(kind) = max(kind) THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            WHEN bool_and(kind IN ('date', 'timestamp')) THEN 'timestamp'
            ELSE 'string' END AS detected_type
FROM typed
GROUP BY feed, file_id, field_position
