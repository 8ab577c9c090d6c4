-- Visits per day and how many get through landing, cart, checkout and purchase in order.
WITH h AS (SELECT DISTINCT hit_id, email, hit_ts, lower(trim(event_type, ' ')) AS kind FROM site_hits WHERE email IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(hit_ts) OVER w IS NULL OR hit_ts > lag(hit_ts) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS cut
      FROM h WINDOW w AS (PARTITION BY email ORDER BY hit_ts, hit_id)),
s AS (SELECT *, sum(cut) OVER (PARTITION BY email ORDER BY hit_ts, hit_id ROWS UNBOUNDED PRECEDING) AS sid FROM g),
v AS (SELECT email, sid, min(hit_ts)::DATE AS day, min(hit_ts) FILTER (WHERE kind = 'landing') AS t1 FROM s GROUP BY email, sid),
v2 AS (SELECT v.email, v.sid, min(hit_ts) AS t2 FROM v JOIN s USING (email, sid) WHERE kind = 'add_to_cart' AND hit_ts >= t1 GROUP BY ALL),
v3 AS (SELECT v2.email, v2.sid, min(hit_ts) AS t3 FROM v2 JOIN s USING (email, sid) WHERE kind = 'checkout' AND hit_ts >= t2 GROUP BY ALL),
v4 AS (SELECT v3.email, v3.sid, min(hit_ts) AS t4 FROM v3 JOIN s USING (email, sid) WHERE kind = 'purchase' AND hit_ts >= t3 GROUP BY ALL)
SELECT day, count(*) AS visits, count(t1) AS landings, count(t2) AS carts, count(t3) AS checkouts, count(t4) AS purchases
FROM v LEFT JOIN v2 USING (email, sid) LEFT JOIN v3 USING (email, sid) LEFT JOIN v4 USING (email, sid) GROUP BY day
