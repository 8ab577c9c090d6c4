-- Engagement rows labelled by the strict rule.
WITH {dates}
SELECT f.source_file, f.line_no, f.email,
  NOT (f.email IS NULL OR f.email = '' OR n1.norm = '01/01/1000 00:00' OR n2.norm = '01/01/1000 00:00'
       OR n3.norm = '01/01/1000 00:00') AS accepted
FROM mail_feed f
LEFT JOIN dn n1 ON n1.raw IS NOT DISTINCT FROM f.fecha_envio
LEFT JOIN dn n2 ON n2.raw IS NOT DISTINCT FROM f.fecha_open
LEFT JOIN dn n3 ON n3.raw IS NOT DISTINCT FROM f.fecha_click
