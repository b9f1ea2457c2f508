WITH file AS (
    SELECT file_id, count(*) AS lines, count(*) FILTER (NOT is_valid) AS rejected_lines
    FROM transaction_winner JOIN raw_files USING (file_id)
    WHERE feed = 'transaction'
    GROUP BY file_id
)
SELECT file_id, lines, rejected_lines, lines * share AS expected_rejects,
       (rejected_lines - expected_rejects) / nullif(sqrt(expected_rejects * (1 - share)), 0) AS deviations
FROM (SELECT *, sum(rejected_lines) OVER () / sum(lines) OVER () AS share FROM file)
WHERE deviations >= 6
