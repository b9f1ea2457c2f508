SELECT file_id, line_no, split_part(line, ',', 1) AS customer_id,
       CASE WHEN len(string_split(line, ',')) < 5 THEN 'short' WHEN is_valid IS NULL THEN 'superseded'
            WHEN email = 'null' THEN 'null_email' ELSE 'bad_date' END AS reason,
       line
FROM profile_lines LEFT JOIN profile_winner USING (file_id, line_no)
WHERE line_no <> 1 AND is_valid IS NOT TRUE
