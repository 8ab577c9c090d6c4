-- Every state of each stored visitor row, file by file.
WITH {dates}, {visitor_kept},
f AS (SELECT file_name, min(landed_at) AS landed FROM feed_files WHERE feed = 'visitor' GROUP BY file_name),
b AS (
  SELECT vf.* FROM vf LEFT JOIN dn n ON n.raw IS NOT DISTINCT FROM vf.fecha_ultima_vista WHERE pre_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY email, source_file
    ORDER BY CASE WHEN last_v = '01/01/1000 00:00' THEN 0 ELSE 1 END DESC, n.ts DESC NULLS LAST, line_no DESC, occ) = 1),
a AS (
  SELECT email, fecha_primera_vista AS first_v, fecha_ultima_vista AS last_v, vistas_totales AS t, vistas_anio_actual AS y, vistas_mes_actual AS m,
    NULL AS source_file, NULL::TIMESTAMP AS landed, 0 AS loaded FROM visitor_store
  UNION ALL SELECT email, first_v, last_v, c_tot, c_year, c_month, source_file, f.landed, 1 FROM b LEFT JOIN f ON f.file_name = b.source_file)
SELECT email, row_number() OVER w AS version, first(first_v) OVER w AS fecha_primera_vista, last_v AS fecha_ultima_vista,
  first(t) OVER w + row_number() OVER w - 1 AS vistas_totales,
  first(y) OVER w + row_number() OVER w - 1 AS vistas_anio_actual,
  first(m) OVER w + row_number() OVER w - 1 AS vistas_mes_actual,
  source_file, landed AS valid_from, lead(landed) OVER w AS valid_to, lead(loaded) OVER w IS NULL AS is_current
FROM a WINDOW w AS (PARTITION BY email ORDER BY loaded, landed NULLS LAST, source_file)
