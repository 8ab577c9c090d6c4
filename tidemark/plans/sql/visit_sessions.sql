-- Sessions per address: a gap of more than 30 minutes starts a new one.
WITH h AS (SELECT DISTINCT hit_id, email, hit_ts, page FROM site_hits WHERE email IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(hit_ts) OVER w IS NULL OR hit_ts > lag(hit_ts) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS cut
      FROM h WINDOW w AS (PARTITION BY email ORDER BY hit_ts, hit_id)),
s AS (SELECT *, sum(cut) OVER (PARTITION BY email ORDER BY hit_ts, hit_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT email, min(hit_ts) AS session_start, max(hit_ts) AS session_end, count(*) AS hits, count(DISTINCT page) AS pages
FROM s GROUP BY email, sid
