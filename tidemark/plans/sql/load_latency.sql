-- Per arrival: attempts, failed and unfinished attempts, first successful load and landing-to-load latency.
WITH r AS (
  SELECT landing_id, count(*) AS attempts,
    count(*) FILTER (WHERE status IS NOT NULL AND status <> 'SUCCEEDED') AS failed,
    count(*) FILTER (WHERE status IS NULL) AS unfinished,
    bool_or(status = 'SUCCEEDED') AS loaded,
    min((finished_at, run_id, rows_read)) FILTER (WHERE status = 'SUCCEEDED' AND finished_at IS NOT NULL) AS first
  FROM load_runs GROUP BY landing_id)
SELECT f.landing_id, f.file_name, f.feed, f.run_date, f.landed_at,
  coalesce(r.attempts, 0) AS attempts, coalesce(r.failed, 0) AS failed, coalesce(r.unfinished, 0) AS unfinished,
  coalesce(r.loaded, false) AS loaded, r.first[1] AS loaded_at, r.first[2] AS load_run_id, r.first[3] AS rows_read,
  epoch(r.first[1] - f.landed_at)::DOUBLE AS latency_seconds
FROM feed_files f LEFT JOIN r ON r.landing_id = f.landing_id
