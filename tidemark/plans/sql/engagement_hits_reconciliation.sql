-- Stored opens and clicks next to the open and click hits logged for the same address.
WITH h AS (
  SELECT email, count(*) FILTER (WHERE lower(event_type) = 'open') AS o,
    count(*) FILTER (WHERE lower(event_type) = 'click') AS c
  FROM (SELECT DISTINCT hit_id, email, event_type FROM site_hits
        WHERE email IS NOT NULL AND lower(event_type) IN ('open', 'click'))
  GROUP BY email)
SELECT s.email, s.opens AS stored_opens, COALESCE(h.o, 0) AS hit_opens,
  s.clicks AS stored_clicks, COALESCE(h.c, 0) AS hit_clicks,
  s.opens - COALESCE(h.o, 0) AS open_gap, s.clicks - COALESCE(h.c, 0) AS click_gap
FROM mail_store s LEFT JOIN h ON h.email = s.email
