-- Files with no successful load attempt on any arrival.
WITH a AS (SELECT f.*, r.run_id, r.started_at, r.status FROM feed_files f LEFT JOIN load_runs r ON r.landing_id = f.landing_id)
SELECT file_name, min(feed) AS feed, min(run_date) AS run_date, min(landed_at) AS first_landed_at, count(run_id) AS attempts,
  arg_max(status, (started_at, run_id)) FILTER (WHERE run_id IS NOT NULL) AS last_status
FROM a GROUP BY file_name HAVING NOT COALESCE(bool_or(status = 'SUCCEEDED'), false)
