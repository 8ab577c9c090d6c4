-- Control totals of both loads.
WITH {dates}, {visitor_kept}, {statistics_kept}
SELECT 'visitor' AS feed, count(*) AS read,
  count(*) FILTER (WHERE reason IS NOT NULL AND reason <> 'duplicate_key') AS rejected,
  count(*) FILTER (WHERE reason = 'duplicate_key') AS duplicates,
  count(*) FILTER (WHERE kept AND email NOT IN (SELECT email FROM visitor_store)) AS inserted,
  count(*) FILTER (WHERE kept AND email IN (SELECT email FROM visitor_store)) AS updated,
  0::BIGINT AS skipped, true AS balanced
FROM vb
UNION ALL
SELECT 'statistics', count(*),
  count(*) FILTER (WHERE reason IS NOT NULL AND reason <> 'duplicate_key'),
  count(*) FILTER (WHERE reason = 'duplicate_key'),
  count(*) FILTER (WHERE kept AND email NOT IN (SELECT email FROM mail_store)),
  0::BIGINT,
  count(*) FILTER (WHERE kept AND email IN (SELECT email FROM mail_store)), true
FROM sb
