-- Addresses the raw feed marked as hard bounces.
SELECT email, count(*) AS rows, max(source_file) AS last_file FROM mail_feed
WHERE upper(trim(badmail)) = 'HARD' AND email IS NOT NULL GROUP BY email
