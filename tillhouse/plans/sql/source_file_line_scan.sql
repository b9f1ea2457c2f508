SELECT object_name, line_no, line, len(string_split(line, ','))::INTEGER AS field_count
FROM delivered_line
WHERE line_no > 1
