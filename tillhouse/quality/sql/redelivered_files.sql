SELECT object_name, first_value(object_name) OVER w AS original_name, strlen(content) AS size_bytes,
       (epoch_us(uploaded_at) - epoch_us(first_value(uploaded_at) OVER w)) // 1000000 AS delay_seconds
FROM source_objects
WHERE content <> ''
WINDOW w AS (PARTITION BY content ORDER BY uploaded_at, object_name)
QUALIFY row_number() OVER w > 1
