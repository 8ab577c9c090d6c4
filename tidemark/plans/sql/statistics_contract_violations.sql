-- Engagement feed values that would not fit the stored table.
WITH cells AS (
  SELECT source_file, line_no, unnest([
    {'column': 'email', 'v': email, 'w': 255}, {'column': 'jyv', 'v': jyv, 'w': 50}, {'column': 'baja', 'v': baja, 'w': 50},
    {'column': 'links', 'v': links, 'w': 255}, {'column': 'ips', 'v': ips, 'w': 255},
    {'column': 'navegadores', 'v': navegadores, 'w': 1500}, {'column': 'plataformas', 'v': plataformas, 'w': 1500},
    {'column': 'opens', 'v': opens, 'w': NULL}, {'column': 'opens_virales', 'v': opens_virales, 'w': NULL},
    {'column': 'clicks', 'v': clicks, 'w': NULL}, {'column': 'clicks_virales', 'v': clicks_virales, 'w': NULL}]) AS c
  FROM mail_feed
)
SELECT source_file, line_no, c['column'] AS "column", 'too_long' AS problem, CAST(length(c['v']) AS INT) AS length
FROM cells WHERE c['w'] IS NOT NULL AND length(c['v']) > c['w']
UNION ALL
SELECT source_file, line_no, c['column'], 'not_a_number', NULL::INT FROM cells
WHERE c['w'] IS NULL AND c['v'] IS NOT NULL AND trim(c['v']) <> ''
  AND NOT (regexp_matches(c['v'], '^ *[+-]?[0-9]+ *$') AND TRY_CAST(trim(c['v']) AS BIGINT) IS NOT NULL)
