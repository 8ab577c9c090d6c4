-- (fragment) sb: engagement feed rows with normalised values, reason and kept flag; sk: kept rows as stored (needs {dates})
sf AS (
  SELECT f.*, ne.norm AS envio_v, no.norm AS open_v, nc.norm AS click_v, no.ts AS open_ts,
    NOT COALESCE(regexp_matches(f.email, '^[^@]+@[^@]+\.[^@]+'), false) AS bad_email,
    CASE WHEN regexp_matches(f.opens, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(f.opens) AS BIGINT) END AS n_opens,
    CASE WHEN regexp_matches(f.opens_virales, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(f.opens_virales) AS BIGINT) END AS n_opens_virales,
    CASE WHEN regexp_matches(f.clicks, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(f.clicks) AS BIGINT) END AS n_clicks,
    CASE WHEN regexp_matches(f.clicks_virales, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(f.clicks_virales) AS BIGINT) END AS n_clicks_virales,
    row_number() OVER (PARTITION BY f.source_file, f.line_no) AS occ
  FROM mail_feed f
  LEFT JOIN dn ne ON ne.raw IS NOT DISTINCT FROM f.fecha_envio
  LEFT JOIN dn no ON no.raw IS NOT DISTINCT FROM f.fecha_open
  LEFT JOIN dn nc ON nc.raw IS NOT DISTINCT FROM f.fecha_click
),
sr AS (
  SELECT *,
    CASE WHEN bad_email THEN 'bad_address'
         WHEN open_v = '01/01/1000 00:00' THEN 'no_open_date'
         WHEN length(email) > 255 OR length(jyv) > 50 OR length(baja) > 50 OR length(links) > 255 OR length(ips) > 255
              OR length(navegadores) > 1500 OR length(plataformas) > 1500 THEN 'too_long'
         WHEN (opens IS NOT NULL AND trim(opens) <> '' AND n_opens IS NULL)
           OR (opens_virales IS NOT NULL AND trim(opens_virales) <> '' AND n_opens_virales IS NULL)
           OR (clicks IS NOT NULL AND trim(clicks) <> '' AND n_clicks IS NULL)
           OR (clicks_virales IS NOT NULL AND trim(clicks_virales) <> '' AND n_clicks_virales IS NULL) THEN 'not_a_number'
    END AS pre_reason
  FROM sf
),
sb AS (
  SELECT *, COALESCE(pre_reason, CASE WHEN NOT kept THEN 'duplicate_key' END) AS reason FROM (
    SELECT *, pre_reason IS NULL AND row_number() OVER (
      PARTITION BY email, pre_reason IS NULL ORDER BY open_ts DESC, source_file DESC, line_no DESC, occ) = 1 AS kept
    FROM sr)
),
sk AS (
  SELECT email, jyv, false AS badmail, baja, envio_v AS fecha_envio, open_v AS fecha_open, n_opens AS opens,
    n_opens_virales AS opens_virales, click_v AS fecha_click, n_clicks AS clicks, n_clicks_virales AS clicks_virales,
    links, ips, navegadores, plataformas
  FROM sb WHERE kept
)
