SELECT object_name, feed, count(*) AS data_lines, count(*) FILTER (len(string_split(line, ',')) < 5) AS short_lines,
       sum(length(line))::BIGINT AS characters
FROM delivered_line
WHERE line_no > 1 AND object_name NOT IN (SELECT object_name FROM raw_files)
GROUP BY object_name, feed
