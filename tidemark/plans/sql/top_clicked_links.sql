-- The 20 links named by the most rows after the load.
WITH {dates}, {statistics_kept}, {statistics_loaded},
rows_links AS (
  SELECT DISTINCT rid, link FROM (
    SELECT row_number() OVER () AS rid, trim(unnest(string_split(links, ',')), ' ') AS link FROM st WHERE links IS NOT NULL)
  WHERE link <> ''
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, link ASC) AS INT) AS rank, link, n AS rows FROM (
  SELECT link, count(*) AS n FROM rows_links GROUP BY link) ORDER BY n DESC, link ASC LIMIT 20
