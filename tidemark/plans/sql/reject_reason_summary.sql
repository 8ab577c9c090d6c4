-- Rejected rows per feed, file and reason.
WITH {dates}, {visitor_kept}, {statistics_kept}
SELECT 'visitor' AS feed, source_file, reason, count(*) AS rows FROM vb WHERE reason IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'statistics', source_file, reason, count(*) FROM sb WHERE reason IS NOT NULL GROUP BY ALL
