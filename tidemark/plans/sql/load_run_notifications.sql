-- Final state and duration of each finished load attempt.
SELECT r.run_id, f.file_name, f.feed, r.status, epoch(r.finished_at - r.started_at)::DOUBLE AS seconds,
  epoch(r.finished_at - r.started_at) > 900 AS over_limit
FROM load_runs r LEFT JOIN feed_files f ON f.landing_id = r.landing_id WHERE r.status IS NOT NULL
