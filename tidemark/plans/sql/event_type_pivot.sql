-- Hit counts per address and event type.
SELECT email,
  count(*) FILTER (WHERE lower(event_type) = 'page_view') AS page_view,
  count(*) FILTER (WHERE lower(event_type) = 'landing') AS landing,
  count(*) FILTER (WHERE lower(event_type) = 'add_to_cart') AS add_to_cart,
  count(*) FILTER (WHERE lower(event_type) = 'checkout') AS checkout,
  count(*) FILTER (WHERE lower(event_type) = 'purchase') AS purchase,
  count(*) FILTER (WHERE lower(event_type) = 'open') AS open,
  count(*) FILTER (WHERE lower(event_type) = 'click') AS click,
  count(*) FILTER (WHERE lower(event_type) = 'unsubscribe') AS unsubscribe
FROM (SELECT DISTINCT hit_id, email, event_type FROM site_hits WHERE email IS NOT NULL)
GROUP BY email
