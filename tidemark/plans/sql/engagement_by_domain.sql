-- Recipients, openers and clickers per lower-cased domain after the load.
WITH {dates}, {statistics_kept}, {statistics_loaded}
SELECT CASE WHEN strpos(email, '@') > 0 THEN lower(split_part(email, '@', -1)) END AS domain, count(*) AS recipients,
  count(*) FILTER (WHERE fecha_open IS NOT NULL AND fecha_open <> '01/01/1000 00:00') AS opened,
  count(*) FILTER (WHERE fecha_click IS NOT NULL AND fecha_click <> '01/01/1000 00:00') AS clicked
FROM st GROUP BY 1
