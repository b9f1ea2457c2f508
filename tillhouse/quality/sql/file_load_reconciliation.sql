SELECT file_id, count(line) AS data_lines,
       count(*) FILTER (len(string_split(line, ',')) < 5) AS short_lines,
       count(*) FILTER (len(string_split(line, ',')) >= 5 AND is_valid IS NULL) AS superseded_lines,
       count(*) FILTER (NOT is_valid) AS rejected_lines,
       count(*) FILTER (is_valid) AS loaded_lines,
       coalesce(round(sum(exact_amount) FILTER (is_valid), 2), 0)::DOUBLE AS loaded_amount
FROM raw_files
LEFT JOIN (SELECT * FROM transaction_lines WHERE line_no <> 1) USING (file_id)
LEFT JOIN transaction_winner USING (file_id, line_no)
WHERE feed = 'transaction'
GROUP BY file_id
