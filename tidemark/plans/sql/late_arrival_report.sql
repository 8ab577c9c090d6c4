-- Late and early arrivals per event day.
SELECT CAST(hit_ts AS DATE) AS day, count(*) AS hits,
  count(*) FILTER (WHERE received_ts > hit_ts + INTERVAL 1 HOUR) AS late,
  count(*) FILTER (WHERE received_ts < hit_ts) AS early,
  max(epoch(received_ts - hit_ts))::DOUBLE AS max_delay_seconds
FROM (SELECT DISTINCT hit_id, hit_ts, received_ts FROM site_hits) GROUP BY 1
