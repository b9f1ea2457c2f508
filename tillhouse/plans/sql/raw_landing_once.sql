SELECT object_name,
       CASE WHEN file_id IS NULL THEN 'copied' ELSE 'refused' END AS status,
       CASE WHEN file_id IS NULL THEN strlen(content) END AS size_bytes,
       CASE WHEN file_id IS NULL THEN sha256(content) END AS sha256
FROM source_objects LEFT JOIN raw_files USING (object_name)
