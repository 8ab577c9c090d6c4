-- Late and early arrivals per browser and platform, with the largest lead and delay.
SELECT browser, platform, count(*) AS hits,
  count(*) FILTER (WHERE received_ts > hit_ts + INTERVAL 1 HOUR) AS late,
  count(*) FILTER (WHERE received_ts < hit_ts) AS early,
  max(epoch(hit_ts - received_ts)::DOUBLE) FILTER (WHERE received_ts < hit_ts) AS max_ahead_seconds,
  max(epoch(received_ts - hit_ts))::DOUBLE AS max_delay_seconds,
  count(*) FILTER (WHERE received_ts < hit_ts) / count(*) AS early_share
FROM (SELECT DISTINCT hit_id, hit_ts, received_ts, browser, platform FROM site_hits) GROUP BY 1, 2
