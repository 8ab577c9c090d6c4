-- Visitor dates and calendar-correct counts derived from hits as of 2025-06-30 23:59:59.999999.
SELECT email,
  strftime(min(hit_ts), '%d/%m/%Y %H:%M') AS fecha_primera_vista,
  strftime(max(hit_ts), '%d/%m/%Y %H:%M') AS fecha_ultima_vista,
  count(*) AS vistas_totales,
  count(*) FILTER (WHERE year(hit_ts) = 2025) AS vistas_anio_actual,
  count(*) FILTER (WHERE year(hit_ts) = 2025 AND month(hit_ts) = 6) AS vistas_mes_actual
FROM (SELECT DISTINCT hit_id, email, hit_ts FROM site_hits
      WHERE email IS NOT NULL AND hit_ts <= TIMESTAMP '2025-06-30 23:59:59.999999')
GROUP BY email
