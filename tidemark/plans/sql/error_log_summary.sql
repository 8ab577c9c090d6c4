-- Stored error documents per shape and feed.
WITH {error_docs}
SELECT shape, feed, count(*) AS rows, count(DISTINCT email) AS distinct_emails, count(DISTINCT payload_key) AS distinct_payloads
FROM ep GROUP BY shape, feed
