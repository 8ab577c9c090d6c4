-- The 20 most visited pages, hits deduplicated by id.
SELECT CAST(row_number() OVER (ORDER BY hits DESC, page ASC) AS INT) AS rank, page, hits FROM (
  SELECT page, count(*) AS hits FROM (SELECT DISTINCT hit_id, page FROM site_hits) WHERE page IS NOT NULL GROUP BY page
) ORDER BY hits DESC, page ASC LIMIT 20
