-- Addresses with an unsubscribing stored row or valid feed row.
SELECT email, bool_or(is_store) AS in_store, count(*) FILTER (WHERE NOT is_store) AS feed_rows FROM (
  SELECT email, true AS is_store FROM mail_store WHERE upper(trim(baja)) = 'SI'
  UNION ALL
  SELECT email, false FROM mail_feed WHERE upper(trim(baja)) = 'SI' AND COALESCE(regexp_matches(email, '^[^@]+@[^@]+\.[^@]+'), false)
) GROUP BY email
