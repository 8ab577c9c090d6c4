-- Visits next to mail engagement for addresses in both loaded tables.
WITH {dates}, {visitor_kept}, {visitor_loaded}, {statistics_kept}, {statistics_loaded}
SELECT vt.email, vt.vistas_totales, vt.fecha_ultima_vista, st.opens, st.clicks, st.jyv, st.baja
FROM vt JOIN st ON st.email = vt.email
