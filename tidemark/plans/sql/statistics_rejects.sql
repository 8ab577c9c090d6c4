-- Error documents of rejected and duplicate engagement rows (ids: hash of feed, file, line and copy number).
WITH {dates}, {statistics_kept},
r AS (
  SELECT source_file, line_no, reason,
    {'email': email, 'jyv': jyv, 'badmail': bad_email, 'baja': baja, 'fecha_envio': envio_v, 'fecha_open': open_v,
     'opens': opens, 'opens_virales': opens_virales, 'fecha_click': click_v, 'clicks': clicks, 'clicks_virales': clicks_virales,
     'links': links, 'ips': ips, 'navegadores': navegadores, 'plataformas': plataformas} AS p,
    sha256(concat_ws('|', 'statistics', source_file, line_no::VARCHAR, occ::VARCHAR)) AS h
  FROM sb WHERE NOT kept
)
SELECT source_file, line_no, reason, to_json(p)::VARCHAR AS payload,
  substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS error_id,
  to_json({'uuid': substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12), 'payload': p})::VARCHAR AS malformacion
FROM r
