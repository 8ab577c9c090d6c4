-- (fragment) st: the engagement table after the load (needs {dates}, {statistics_kept})
st AS (
  SELECT * FROM mail_store
  UNION ALL
  SELECT * FROM sk WHERE email NOT IN (SELECT email FROM mail_store)
)
