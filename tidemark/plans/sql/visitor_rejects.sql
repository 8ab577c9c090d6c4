-- Error documents of rejected and duplicate visitor rows (ids: hash of feed, file, line and copy number).
WITH {dates}, {visitor_kept},
r AS (
  SELECT source_file, line_no, reason,
    {'email': email, 'fecha_primera_vista': first_v, 'fecha_ultima_vista': last_v, 'vistas_totales': vistas_totales,
     'vistas_anio_actual': vistas_anio_actual, 'vistas_mes_actual': vistas_mes_actual} AS p,
    sha256(concat_ws('|', 'visitor', source_file, line_no::VARCHAR, occ::VARCHAR)) AS h
  FROM vb WHERE NOT kept
)
SELECT source_file, line_no, reason, to_json(p)::VARCHAR AS payload,
  substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS error_id,
  to_json({'uuid': substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12), 'payload': p})::VARCHAR AS malformacion
FROM r
