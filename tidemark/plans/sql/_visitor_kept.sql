-- (fragment) vb: visitor feed rows with normalised values, reason and kept flag; k: kept rows (needs {dates})
vf AS (
  SELECT f.*, n1.norm AS first_v, n2.norm AS last_v,
    COALESCE(CASE WHEN regexp_matches(f.vistas_totales, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(f.vistas_totales) AS BIGINT) END, 0) AS c_tot,
    COALESCE(CASE WHEN regexp_matches(f.vistas_anio_actual, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(f.vistas_anio_actual) AS BIGINT) END, 0) AS c_year,
    COALESCE(CASE WHEN regexp_matches(f.vistas_mes_actual, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(f.vistas_mes_actual) AS BIGINT) END, 0) AS c_month,
    CASE WHEN NOT COALESCE(regexp_matches(f.email, '^[^@]+@[^@]+\.[^@]+'), false) THEN 'bad_address'
         WHEN length(f.email) > 255 THEN 'too_long' END AS pre_reason,
    row_number() OVER (PARTITION BY f.source_file, f.line_no) AS occ
  FROM visit_feed f
  LEFT JOIN dn n1 ON n1.raw IS NOT DISTINCT FROM f.fecha_primera_vista
  LEFT JOIN dn n2 ON n2.raw IS NOT DISTINCT FROM f.fecha_ultima_vista
),
vb AS (
  SELECT *, COALESCE(pre_reason, CASE WHEN NOT kept THEN 'duplicate_key' END) AS reason FROM (
    SELECT *, pre_reason IS NULL AND row_number() OVER (
      PARTITION BY email, pre_reason IS NULL
      ORDER BY CASE WHEN last_v = '01/01/1000 00:00' THEN 0 ELSE 1 END DESC, ts_last DESC NULLS LAST,
               source_file DESC, line_no DESC, occ) = 1 AS kept
    FROM (SELECT vf.*, n.ts AS ts_last FROM vf LEFT JOIN dn n ON n.raw IS NOT DISTINCT FROM vf.fecha_ultima_vista))
),
k AS (SELECT * FROM vb WHERE kept)
