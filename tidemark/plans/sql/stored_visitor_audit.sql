-- Problems of the stored visitor table, once per address.
WITH d AS (SELECT DISTINCT raw FROM (SELECT fecha_primera_vista AS raw FROM visitor_store UNION ALL SELECT fecha_ultima_vista FROM visitor_store)),
dp AS (
  SELECT raw,
    TRY_CAST(trim(regexp_extract(raw, '^([0-9]{1,2}| [1-9])/([0-9]{1,2})/([0-9]{4})[ \t\n\v\f\r]+([0-9]{1,2}):([0-9]{1,2})$', 1)) AS INT) AS dd,
    TRY_CAST(regexp_extract(raw, '^([0-9]{1,2}| [1-9])/([0-9]{1,2})/([0-9]{4})[ \t\n\v\f\r]+([0-9]{1,2}):([0-9]{1,2})$', 2) AS INT) AS mm,
    TRY_CAST(regexp_extract(raw, '^([0-9]{1,2}| [1-9])/([0-9]{1,2})/([0-9]{4})[ \t\n\v\f\r]+([0-9]{1,2}):([0-9]{1,2})$', 3) AS INT) AS yy,
    TRY_CAST(regexp_extract(raw, '^([0-9]{1,2}| [1-9])/([0-9]{1,2})/([0-9]{4})[ \t\n\v\f\r]+([0-9]{1,2}):([0-9]{1,2})$', 4) AS INT) AS hh,
    TRY_CAST(regexp_extract(raw, '^([0-9]{1,2}| [1-9])/([0-9]{1,2})/([0-9]{4})[ \t\n\v\f\r]+([0-9]{1,2}):([0-9]{1,2})$', 5) AS INT) AS mi
  FROM d),
dn AS (SELECT raw, CASE WHEN yy BETWEEN 1 AND 9999 AND mm BETWEEN 1 AND 12 AND dd >= 1
          AND dd <= day(last_day(make_date(yy, mm, 1))) AND hh BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59
         THEN printf('%02d/%02d/%04d %02d:%02d', dd, mm, yy, hh, mi) ELSE '01/01/1000 00:00' END AS norm FROM dp),
t AS (
  SELECT s.*, n1.norm AS n1, n2.norm AS n2 FROM visitor_store s
  LEFT JOIN dn n1 ON n1.raw = s.fecha_primera_vista LEFT JOIN dn n2 ON n2.raw = s.fecha_ultima_vista
)
SELECT email, 'bad_address' AS problem FROM t WHERE NOT COALESCE(regexp_matches(email, '^[^@]+@[^@]+\.[^@]+'), false)
UNION ALL SELECT email, 'too_long' FROM t WHERE length(email) > 255
UNION ALL SELECT email, 'bad_date' FROM t WHERE fecha_primera_vista <> n1 OR fecha_ultima_vista <> n2
UNION ALL SELECT email, 'sentinel_date' FROM t WHERE fecha_primera_vista = '01/01/1000 00:00' OR fecha_ultima_vista = '01/01/1000 00:00'
UNION ALL SELECT email, 'null_value' FROM t WHERE fecha_primera_vista IS NULL OR fecha_ultima_vista IS NULL OR vistas_totales IS NULL
  OR vistas_anio_actual IS NULL OR vistas_mes_actual IS NULL
UNION ALL SELECT email, 'counter_order' FROM t WHERE vistas_anio_actual > vistas_totales OR vistas_mes_actual > vistas_anio_actual
UNION ALL SELECT email, 'negative' FROM t WHERE vistas_totales < 0 OR vistas_anio_actual < 0 OR vistas_mes_actual < 0
