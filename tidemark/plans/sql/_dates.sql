-- (fragment) dn(raw, norm, ts): every distinct date text of both feeds, normalised and as a timestamp
d AS (
  SELECT DISTINCT raw FROM (
    SELECT fecha_primera_vista AS raw FROM visit_feed UNION ALL SELECT fecha_ultima_vista FROM visit_feed
    UNION ALL SELECT fecha_envio FROM mail_feed UNION ALL SELECT fecha_open FROM mail_feed
    UNION ALL SELECT fecha_click FROM mail_feed)
),
dp AS (
  SELECT raw,
    TRY_CAST(trim(regexp_extract(raw, '^([0-9]{1,2}| [1-9])/([0-9]{1,2})/([0-9]{4})[ \t\n\v\f\r]+([0-9]{1,2}):([0-9]{1,2})$', 1)) AS INT) AS dd,
    TRY_CAST(trim(regexp_extract(raw, '^([0-9]{1,2}| [1-9])/([0-9]{1,2})/([0-9]{4})[ \t\n\v\f\r]+([0-9]{1,2}):([0-9]{1,2})$', 2)) AS INT) AS mm,
    TRY_CAST(trim(regexp_extract(raw, '^([0-9]{1,2}| [1-9])/([0-9]{1,2})/([0-9]{4})[ \t\n\v\f\r]+([0-9]{1,2}):([0-9]{1,2})$', 3)) AS INT) AS yy,
    TRY_CAST(trim(regexp_extract(raw, '^([0-9]{1,2}| [1-9])/([0-9]{1,2})/([0-9]{4})[ \t\n\v\f\r]+([0-9]{1,2}):([0-9]{1,2})$', 4)) AS INT) AS hh,
    TRY_CAST(trim(regexp_extract(raw, '^([0-9]{1,2}| [1-9])/([0-9]{1,2})/([0-9]{4})[ \t\n\v\f\r]+([0-9]{1,2}):([0-9]{1,2})$', 5)) AS INT) AS mi
  FROM d
),
dn AS (
  SELECT raw, norm,
    CASE WHEN norm <> '01/01/1000 00:00' THEN make_timestamp(yy, mm, dd, hh, mi, 0) END AS ts
  FROM (
    SELECT *, CASE WHEN yy BETWEEN 1 AND 9999 AND mm BETWEEN 1 AND 12 AND dd >= 1
          AND dd <= day(last_day(make_date(yy, mm, 1))) AND hh BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59
         THEN printf('%02d/%02d/%04d %02d:%02d', dd, mm, yy, hh, mi) ELSE '01/01/1000 00:00' END AS norm
    FROM dp)
)
