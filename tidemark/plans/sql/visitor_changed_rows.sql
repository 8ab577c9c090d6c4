-- Rows a keyed upsert applies for the batch, labelled insert or update.
WITH {dates}, {visitor_kept}, {visitor_loaded}
SELECT vt.*, CASE WHEN s.email IS NULL THEN 'insert' ELSE 'update' END AS change
FROM vt JOIN k ON k.email = vt.email LEFT JOIN visitor_store s ON s.email = vt.email
