-- The visitor table after one batch: keyed upsert of the kept feed rows.
WITH {dates}, {visitor_kept}, {visitor_loaded}
SELECT * FROM vt
