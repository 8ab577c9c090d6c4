-- Purchases credited to the campaign of the buyer's latest click within 168 hours.
WITH {dates},
c AS (SELECT lower(trim(m.email, ' ')) AS email, n.ts, upper(trim(m.jyv, ' ')) AS campaign
      FROM mail_feed m JOIN dn n ON n.raw = m.fecha_click WHERE n.ts IS NOT NULL AND trim(m.email, ' ') <> ''),
o AS (SELECT email, ts, min(campaign) AS campaign FROM c GROUP BY email, ts),
p AS (SELECT DISTINCT hit_id, lower(trim(email, ' ')) AS email, hit_ts FROM site_hits
      WHERE lower(trim(event_type, ' ')) = 'purchase' AND trim(email, ' ') <> ''),
a AS (SELECT p.hit_id, p.email, o.campaign FROM p ASOF JOIN o ON p.email = o.email AND p.hit_ts >= o.ts
      WHERE p.hit_ts <= o.ts + INTERVAL 168 HOUR)
SELECT k.campaign, k.clickers, count(a.hit_id) AS purchases, count(DISTINCT a.email) AS buyers
FROM (SELECT campaign, count(DISTINCT email) AS clickers FROM c GROUP BY campaign) k
LEFT JOIN a ON a.campaign IS NOT DISTINCT FROM k.campaign GROUP BY k.campaign, k.clickers
