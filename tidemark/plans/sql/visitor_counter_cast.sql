-- Stored value of each distinct visitor counter text.
SELECT raw,
  COALESCE(CASE WHEN regexp_matches(raw, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(raw) AS BIGINT) END, 0) AS value
FROM (SELECT vistas_totales AS raw FROM visit_feed UNION SELECT vistas_anio_actual FROM visit_feed
      UNION SELECT vistas_mes_actual FROM visit_feed)
