-- Address validity of each distinct address text of both feeds.
SELECT email, COALESCE(regexp_matches(email, '^[^@]+@[^@]+\.[^@]+'), false) AS valid
FROM (SELECT email FROM visit_feed UNION SELECT email FROM mail_feed)
