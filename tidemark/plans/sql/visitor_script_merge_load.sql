-- The visitor table after the coded merge: batch counters + 1, first visit from the batch, last visit kept.
WITH {dates}, {visitor_kept}
SELECT COALESCE(k.email, s.email) AS email,
  CASE WHEN k.email IS NULL THEN s.fecha_primera_vista ELSE k.first_v END AS fecha_primera_vista,
  CASE WHEN s.email IS NOT NULL THEN s.fecha_ultima_vista ELSE k.last_v END AS fecha_ultima_vista,
  CASE WHEN k.email IS NULL THEN s.vistas_totales WHEN s.email IS NULL THEN k.c_tot ELSE k.c_tot + 1 END AS vistas_totales,
  CASE WHEN k.email IS NULL THEN s.vistas_anio_actual WHEN s.email IS NULL THEN k.c_year ELSE k.c_year + 1 END AS vistas_anio_actual,
  CASE WHEN k.email IS NULL THEN s.vistas_mes_actual WHEN s.email IS NULL THEN k.c_month ELSE k.c_month + 1 END AS vistas_mes_actual
FROM k FULL OUTER JOIN visitor_store s ON k.email = s.email
