-- (fragment) vt: the visitor table after the load (needs {dates}, {visitor_kept})
vt AS (
  SELECT COALESCE(k.email, s.email) AS email,
    CASE WHEN s.email IS NOT NULL THEN s.fecha_primera_vista ELSE k.first_v END AS fecha_primera_vista,
    CASE WHEN k.email IS NOT NULL THEN k.last_v ELSE s.fecha_ultima_vista END AS fecha_ultima_vista,
    CASE WHEN k.email IS NULL THEN s.vistas_totales WHEN s.email IS NULL THEN k.c_tot ELSE s.vistas_totales + 1 END AS vistas_totales,
    CASE WHEN k.email IS NULL THEN s.vistas_anio_actual WHEN s.email IS NULL THEN k.c_year ELSE s.vistas_anio_actual + 1 END AS vistas_anio_actual,
    CASE WHEN k.email IS NULL THEN s.vistas_mes_actual WHEN s.email IS NULL THEN k.c_month ELSE s.vistas_mes_actual + 1 END AS vistas_mes_actual
  FROM k FULL OUTER JOIN visitor_store s ON k.email = s.email
)
