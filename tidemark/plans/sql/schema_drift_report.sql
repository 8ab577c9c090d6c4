-- Contract columns missing from each landed file's header, and header columns the contract lacks.
WITH h AS (
  SELECT file_name, string_split(regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), ''), ',') AS names
  FROM landed_lines WHERE line_no = 1
),
c AS (
  SELECT 'visitor' AS feed, ['email', 'fecha_primera_vista', 'fecha_ultima_vista', 'vistas_totales', 'vistas_anio_actual',
    'vistas_mes_actual'] AS contract
  UNION ALL
  SELECT 'statistics', ['email', 'jyv', 'badmail', 'baja', 'fecha_envio', 'fecha_open', 'opens', 'opens_virales', 'fecha_click',
    'clicks', 'clicks_virales', 'links', 'ips', 'navegadores', 'plataformas']
),
f AS (SELECT DISTINCT file_name, feed FROM feed_files)
SELECT h.file_name, f.feed,
  COALESCE(list_sort(list_distinct(list_filter(c.contract, lambda x: NOT list_contains(h.names, x)))), []) AS missing,
  COALESCE(list_sort(list_distinct(list_filter(h.names, lambda x: NOT list_contains(c.contract, x)))), []) AS extra
FROM h LEFT JOIN f ON f.file_name = h.file_name LEFT JOIN c ON c.feed = f.feed
