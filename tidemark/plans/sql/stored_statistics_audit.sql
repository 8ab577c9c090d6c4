-- Problems of the stored engagement table, once per address.
WITH d AS (SELECT DISTINCT raw FROM (SELECT fecha_envio AS raw FROM mail_store UNION ALL SELECT fecha_open FROM mail_store
                                      UNION ALL SELECT fecha_click FROM mail_store)),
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
  SELECT s.*, n1.norm AS n1, n2.norm AS n2, n3.norm AS n3 FROM mail_store s
  LEFT JOIN dn n1 ON n1.raw = s.fecha_envio LEFT JOIN dn n2 ON n2.raw = s.fecha_open LEFT JOIN dn n3 ON n3.raw = s.fecha_click
)
SELECT email, 'bad_address' AS problem FROM t WHERE NOT COALESCE(regexp_matches(email, '^[^@]+@[^@]+\.[^@]+'), false)
UNION ALL SELECT email, 'too_long' FROM t WHERE length(email) > 255 OR length(jyv) > 50 OR length(baja) > 50 OR length(links) > 255
  OR length(ips) > 255 OR length(navegadores) > 1500 OR length(plataformas) > 1500
UNION ALL SELECT email, 'bad_date' FROM t WHERE fecha_envio <> n1 OR fecha_open <> n2 OR fecha_click <> n3
UNION ALL SELECT email, 'no_open_date' FROM t WHERE fecha_open IS NULL OR fecha_open = '01/01/1000 00:00'
UNION ALL SELECT email, 'badmail_not_false' FROM t WHERE badmail IS NULL OR badmail
UNION ALL SELECT email, 'null_counter' FROM t WHERE opens IS NULL OR opens_virales IS NULL OR clicks IS NULL OR clicks_virales IS NULL
