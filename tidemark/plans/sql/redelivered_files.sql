-- File names that landed more than once.
SELECT file_name, count(*) AS arrivals, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM feed_files GROUP BY file_name HAVING count(*) > 1
