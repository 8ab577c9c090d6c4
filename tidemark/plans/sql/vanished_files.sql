-- Files that landed but have no lines in the landing folder, and whether any arrival was loaded.
SELECT file_name, last(feed ORDER BY landed_at, landing_id) AS feed, last(run_date ORDER BY landed_at, landing_id) AS run_date,
  max(landed_at) AS last_landed_at, bool_or(landing_id IN (SELECT landing_id FROM load_runs WHERE status = 'SUCCEEDED')) AS loaded
FROM feed_files WHERE file_name NOT IN (SELECT file_name FROM landed_lines) GROUP BY file_name
