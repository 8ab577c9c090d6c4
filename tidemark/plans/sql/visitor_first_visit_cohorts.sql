-- Visitors per month of first visit after the load: count, returned in a later month, summed visits.
WITH {dates}, {visitor_kept}, {visitor_loaded},
m AS (
  SELECT vistas_totales,
    CASE WHEN regexp_full_match(fecha_primera_vista, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') AND fecha_primera_vista <> '01/01/1000 00:00'
      THEN substr(fecha_primera_vista, 7, 4) || '-' || substr(fecha_primera_vista, 4, 2) END AS f,
    CASE WHEN regexp_full_match(fecha_ultima_vista, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') AND fecha_ultima_vista <> '01/01/1000 00:00'
      THEN substr(fecha_ultima_vista, 7, 4) || '-' || substr(fecha_ultima_vista, 4, 2) END AS l
  FROM vt)
SELECT f AS first_visit_month, count(*) AS visitors, count(*) FILTER (WHERE l > f) AS returned,
  sum(vistas_totales)::BIGINT AS visits
FROM m GROUP BY f
