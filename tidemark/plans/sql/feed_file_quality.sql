-- Data quality per feed file.
WITH {dates},
ok AS (
  SELECT raw, raw IS NULL OR trim(raw) = '' OR (regexp_matches(raw, '^ *[+-]?[0-9]+ *$') AND TRY_CAST(trim(raw) AS BIGINT) IS NOT NULL) AS good
  FROM (SELECT vistas_totales AS raw FROM visit_feed UNION SELECT vistas_anio_actual FROM visit_feed UNION SELECT vistas_mes_actual FROM visit_feed
        UNION SELECT opens FROM mail_feed UNION SELECT opens_virales FROM mail_feed UNION SELECT clicks FROM mail_feed
        UNION SELECT clicks_virales FROM mail_feed)
),
s AS (SELECT raw, norm = '01/01/1000 00:00' AS sent FROM dn)
SELECT f.source_file, 'visitor' AS feed, count(*) AS rows, count(DISTINCT f.email) AS distinct_emails,
  count(*) FILTER (WHERE NOT COALESCE(regexp_matches(f.email, '^[^@]+@[^@]+\.[^@]+'), false)) AS invalid_emails,
  sum((SELECT count(*) FROM s WHERE s.sent AND s.raw IS NOT DISTINCT FROM f.fecha_primera_vista)
    + (SELECT count(*) FROM s WHERE s.sent AND s.raw IS NOT DISTINCT FROM f.fecha_ultima_vista))::BIGINT AS sentinel_dates,
  sum((SELECT count(*) FROM ok WHERE NOT ok.good AND ok.raw IS NOT DISTINCT FROM f.vistas_totales)
    + (SELECT count(*) FROM ok WHERE NOT ok.good AND ok.raw IS NOT DISTINCT FROM f.vistas_anio_actual)
    + (SELECT count(*) FROM ok WHERE NOT ok.good AND ok.raw IS NOT DISTINCT FROM f.vistas_mes_actual))::BIGINT AS bad_counters
FROM visit_feed f GROUP BY f.source_file
UNION ALL
SELECT f.source_file, 'statistics', count(*), count(DISTINCT f.email),
  count(*) FILTER (WHERE NOT COALESCE(regexp_matches(f.email, '^[^@]+@[^@]+\.[^@]+'), false)),
  sum((SELECT count(*) FROM s WHERE s.sent AND s.raw IS NOT DISTINCT FROM f.fecha_envio)
    + (SELECT count(*) FROM s WHERE s.sent AND s.raw IS NOT DISTINCT FROM f.fecha_open)
    + (SELECT count(*) FROM s WHERE s.sent AND s.raw IS NOT DISTINCT FROM f.fecha_click))::BIGINT,
  sum((SELECT count(*) FROM ok WHERE NOT ok.good AND ok.raw IS NOT DISTINCT FROM f.opens)
    + (SELECT count(*) FROM ok WHERE NOT ok.good AND ok.raw IS NOT DISTINCT FROM f.opens_virales)
    + (SELECT count(*) FROM ok WHERE NOT ok.good AND ok.raw IS NOT DISTINCT FROM f.clicks)
    + (SELECT count(*) FROM ok WHERE NOT ok.good AND ok.raw IS NOT DISTINCT FROM f.clicks_virales))::BIGINT
FROM mail_feed f GROUP BY f.source_file
