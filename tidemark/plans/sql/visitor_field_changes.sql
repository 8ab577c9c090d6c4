-- Stored visitor values that the load overwrites.
WITH {dates}, {visitor_kept}, {visitor_loaded},
c AS (SELECT s.email, unnest([
    {field: 'fecha_primera_vista', before: s.fecha_primera_vista, after: v.fecha_primera_vista},
    {field: 'fecha_ultima_vista', before: s.fecha_ultima_vista, after: v.fecha_ultima_vista},
    {field: 'vistas_totales', before: s.vistas_totales::VARCHAR, after: v.vistas_totales::VARCHAR},
    {field: 'vistas_anio_actual', before: s.vistas_anio_actual::VARCHAR, after: v.vistas_anio_actual::VARCHAR},
    {field: 'vistas_mes_actual', before: s.vistas_mes_actual::VARCHAR, after: v.vistas_mes_actual::VARCHAR}], recursive := true)
  FROM visitor_store s JOIN vt v ON v.email = s.email)
SELECT email, field, before, after FROM c WHERE before IS DISTINCT FROM after
