SELECT file_id, line_no,
       CASE WHEN len(string_split(line, ',')) < 5 THEN 'short' WHEN is_valid IS NULL THEN 'superseded'
            WHEN NOT is_number THEN 'bad_amount' WHEN amount IS NULL THEN 'out_of_range' ELSE 'bad_date' END AS reason,
       line
FROM transaction_lines LEFT JOIN transaction_winner USING (file_id, line_no)
WHERE line_no <> 1 AND is_valid IS NOT TRUE
