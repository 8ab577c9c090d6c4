-- Visitor rows with the design's defaults filled in.
SELECT source_file, line_no, COALESCE(email, 'missing') AS email,
  COALESCE(fecha_primera_vista, '1000-01-01') AS fecha_primera_vista, COALESCE(fecha_ultima_vista, '1000-01-01') AS fecha_ultima_vista,
  vistas_totales, vistas_anio_actual, vistas_mes_actual
FROM visit_feed
