-- Per IP: its hits, the most within any 60 seconds, and the first start of such a minute.
WITH h AS (SELECT DISTINCT hit_id, ip, hit_ts FROM site_hits WHERE ip IS NOT NULL),
w AS (SELECT ip, hit_ts, count(*) OVER (PARTITION BY ip ORDER BY hit_ts RANGE BETWEEN CURRENT ROW AND INTERVAL 1 MINUTE FOLLOWING) AS n FROM h),
m AS (SELECT *, max(n) OVER (PARTITION BY ip) AS most FROM w)
SELECT ip, count(*) AS hits, max(n) AS peak_hits, min(hit_ts) FILTER (WHERE n = most) AS peak_start FROM m GROUP BY ip
