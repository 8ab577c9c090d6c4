-- Engagement per campaign code in the table after the load.
WITH {dates}, {statistics_kept}, {statistics_loaded}
SELECT jyv, count(*) AS recipients,
  count(*) FILTER (WHERE fecha_open IS NOT NULL AND fecha_open <> '01/01/1000 00:00') AS opened,
  count(*) FILTER (WHERE fecha_click IS NOT NULL AND fecha_click <> '01/01/1000 00:00') AS clicked,
  COALESCE(sum(opens), 0) AS opens, COALESCE(sum(clicks), 0) AS clicks,
  count(*) FILTER (WHERE upper(trim(baja)) = 'SI') AS unsubscribed,
  (count(*) FILTER (WHERE fecha_open IS NOT NULL AND fecha_open <> '01/01/1000 00:00'))::DOUBLE / count(*) AS open_rate
FROM st GROUP BY jyv
