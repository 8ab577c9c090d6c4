-- Address texts that differ only by case or surrounding white space.
WITH c AS (
  SELECT email, max(is_stored) AS is_stored FROM (
    SELECT email, 1 AS is_stored FROM visitor_store
    UNION ALL SELECT email, 0 FROM visit_feed WHERE COALESCE(regexp_matches(email, '^[^@]+@[^@]+\.[^@]+'), false))
  GROUP BY email)
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS folded, list_sort(list(email)) AS variants, CAST(sum(is_stored) AS INT) AS stored
FROM c GROUP BY 1 HAVING count(*) >= 2
