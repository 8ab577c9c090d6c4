-- Kept visitor feed rows as a first load stores them.
WITH {dates}, {visitor_kept}
SELECT email, first_v AS fecha_primera_vista, last_v AS fecha_ultima_vista,
  c_tot AS vistas_totales, c_year AS vistas_anio_actual, c_month AS vistas_mes_actual
FROM k
