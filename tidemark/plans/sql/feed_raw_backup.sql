-- Every landed line with its file's business day.
SELECT f.run_date, l.file_name, l.line_no, l.line
FROM landed_lines l LEFT JOIN (SELECT DISTINCT file_name, run_date FROM feed_files) f ON f.file_name = l.file_name
