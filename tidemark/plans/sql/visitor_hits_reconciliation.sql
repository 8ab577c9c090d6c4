-- Stored visitor counters next to counters derived from hits.
WITH h AS (
  SELECT email, count(*) AS t, count(*) FILTER (WHERE year(hit_ts) = 2025) AS y,
    count(*) FILTER (WHERE year(hit_ts) = 2025 AND month(hit_ts) = 6) AS m
  FROM (SELECT DISTINCT hit_id, email, hit_ts FROM site_hits WHERE email IS NOT NULL AND hit_ts <= TIMESTAMP '2025-06-30 23:59:59.999999')
  GROUP BY email)
SELECT s.email, s.vistas_totales AS stored_total, COALESCE(h.t, 0) AS derived_total,
  s.vistas_anio_actual AS stored_year, COALESCE(h.y, 0) AS derived_year,
  s.vistas_mes_actual AS stored_month, COALESCE(h.m, 0) AS derived_month,
  s.vistas_totales - COALESCE(h.t, 0) AS total_gap
FROM visitor_store s LEFT JOIN h ON h.email = s.email
