-- Kept rows of stored addresses whose values differ from the store, with the changed columns.
WITH {dates}, {statistics_kept}
SELECT email, changed FROM (
  SELECT k.email, list_filter([
    CASE WHEN k.badmail IS DISTINCT FROM s.badmail THEN 'badmail' END,
    CASE WHEN k.baja IS DISTINCT FROM s.baja THEN 'baja' END,
    CASE WHEN k.clicks IS DISTINCT FROM s.clicks THEN 'clicks' END,
    CASE WHEN k.clicks_virales IS DISTINCT FROM s.clicks_virales THEN 'clicks_virales' END,
    CASE WHEN k.fecha_click IS DISTINCT FROM s.fecha_click THEN 'fecha_click' END,
    CASE WHEN k.fecha_envio IS DISTINCT FROM s.fecha_envio THEN 'fecha_envio' END,
    CASE WHEN k.fecha_open IS DISTINCT FROM s.fecha_open THEN 'fecha_open' END,
    CASE WHEN k.ips IS DISTINCT FROM s.ips THEN 'ips' END,
    CASE WHEN k.jyv IS DISTINCT FROM s.jyv THEN 'jyv' END,
    CASE WHEN k.links IS DISTINCT FROM s.links THEN 'links' END,
    CASE WHEN k.navegadores IS DISTINCT FROM s.navegadores THEN 'navegadores' END,
    CASE WHEN k.opens IS DISTINCT FROM s.opens THEN 'opens' END,
    CASE WHEN k.opens_virales IS DISTINCT FROM s.opens_virales THEN 'opens_virales' END,
    CASE WHEN k.plataformas IS DISTINCT FROM s.plataformas THEN 'plataformas' END], lambda x: x IS NOT NULL) AS changed
  FROM sk k JOIN mail_store s ON s.email = k.email)
WHERE len(changed) > 0
