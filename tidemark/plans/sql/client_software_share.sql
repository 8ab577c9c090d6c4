-- Share of stored rows naming each browser and platform after the load.
WITH {dates}, {statistics_kept}, {statistics_loaded},
cells AS (
  SELECT row_number() OVER () AS rid, 'browser' AS kind, navegadores AS v FROM st WHERE navegadores IS NOT NULL
  UNION ALL
  SELECT row_number() OVER () + 100000000000, 'platform', plataformas FROM st WHERE plataformas IS NOT NULL
),
names AS (SELECT DISTINCT rid, kind, name FROM (SELECT rid, kind, trim(unnest(string_split(v, ',')), ' ') AS name FROM cells) WHERE name <> ''),
totals AS (SELECT kind, count(*) AS total FROM cells GROUP BY kind)
SELECT n.kind, n.name, count(*) AS rows, count(*)::DOUBLE / any_value(t.total) AS share
FROM names n JOIN totals t ON t.kind = n.kind GROUP BY n.kind, n.name
