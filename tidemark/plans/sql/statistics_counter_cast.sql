-- Typed value of each distinct engagement counter text and whether it fits a bigint.
SELECT raw,
  CASE WHEN regexp_matches(raw, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(raw) AS BIGINT) END AS value,
  raw IS NULL OR trim(raw) = '' OR (regexp_matches(raw, '^ *[+-]?[0-9]+ *$') AND TRY_CAST(trim(raw) AS BIGINT) IS NOT NULL) AS ok
FROM (SELECT opens AS raw FROM mail_feed UNION SELECT opens_virales FROM mail_feed
      UNION SELECT clicks FROM mail_feed UNION SELECT clicks_virales FROM mail_feed)
