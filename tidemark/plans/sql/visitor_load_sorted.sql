-- The visitor table after the load (row order is checked separately).
WITH {dates}, {visitor_kept}, {visitor_loaded}
SELECT * FROM vt
