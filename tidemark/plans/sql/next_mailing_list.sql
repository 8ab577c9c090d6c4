-- Whether each address of both loaded tables may be mailed.
WITH {dates}, {visitor_kept}, {visitor_loaded}, {statistics_kept}, {statistics_loaded},
v AS (SELECT DISTINCT lower(trim(email, ' ')) AS email FROM vt),
s AS (SELECT DISTINCT lower(trim(email, ' ')) AS email FROM st),
gone AS (
  SELECT lower(trim(email, ' ')) AS email FROM mail_store WHERE upper(trim(baja, ' ')) = 'SI'
  UNION SELECT lower(trim(email, ' ')) FROM mail_feed WHERE upper(trim(baja, ' ')) = 'SI'
  UNION SELECT lower(trim(email, ' ')) FROM site_hits WHERE lower(trim(event_type, ' ')) = 'unsubscribe'),
hard AS (SELECT DISTINCT lower(trim(email, ' ')) AS email FROM mail_feed WHERE upper(trim(badmail, ' ')) = 'HARD')
SELECT a.email, CASE WHEN NOT regexp_matches(a.email, '^[^@]+@[^@]+\.[^@]+') THEN 'invalid'
                     WHEN gone.email IS NOT NULL THEN 'unsubscribed' WHEN hard.email IS NOT NULL THEN 'bounced' ELSE 'send' END AS decision,
  v.email IS NOT NULL AS in_visitors, s.email IS NOT NULL AS in_statistics
FROM (SELECT email FROM v UNION SELECT email FROM s) a
LEFT JOIN v USING (email) LEFT JOIN s USING (email) LEFT JOIN gone USING (email) LEFT JOIN hard USING (email)
