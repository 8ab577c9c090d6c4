-- Visitors per total-visit band after the load.
WITH {dates}, {visitor_kept}, {visitor_loaded}
SELECT band, count(*) AS visitors, count(*) FILTER (WHERE vistas_mes_actual > 0) AS active_month FROM (
  SELECT *, CASE WHEN vistas_totales IS NULL THEN 'null' WHEN vistas_totales <= 0 THEN '0' WHEN vistas_totales = 1 THEN '1'
    WHEN vistas_totales <= 4 THEN '2-4' WHEN vistas_totales <= 9 THEN '5-9' WHEN vistas_totales <= 49 THEN '10-49'
    ELSE '50+' END AS band FROM vt)
GROUP BY band
