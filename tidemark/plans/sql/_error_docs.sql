-- (fragment) ep: stored error documents with shape, uuid, feed, email and a key-order-free payload key
ej AS (SELECT id, malformacion, CASE WHEN json_valid(malformacion) THEN malformacion END AS j FROM error_log),
es AS (
  SELECT *, CASE
      WHEN json_type(j, '$.uuid') = 'VARCHAR' AND json_type(j, '$.payload') = 'OBJECT' THEN 'uuid'
      WHEN json_exists(j, '$.id') AND json_type(j, '$.payload') = 'OBJECT' AND json_type(j, '$.payload.text') = 'VARCHAR' THEN 'text'
      ELSE 'invalid' END AS shape
  FROM ej
),
ep AS (
  SELECT id, malformacion, shape,
    CASE WHEN shape = 'uuid' THEN j ->> '$.uuid' END AS uuid,
    CASE WHEN shape = 'uuid' THEN CASE WHEN json_exists(j, '$.payload.fecha_primera_vista') THEN 'visitor'
                                       WHEN json_exists(j, '$.payload.fecha_open') THEN 'statistics' END END AS feed,
    CASE WHEN shape = 'uuid' THEN CASE WHEN json_type(j, '$.payload.email') = 'VARCHAR' THEN j ->> '$.payload.email' END
         WHEN shape = 'text' THEN split_part(j ->> '$.payload.text', ' | ', 1) END AS email,
    CASE WHEN shape = 'uuid' THEN (
      SELECT string_agg(to_json(k) || ':' || json_extract(j -> '$.payload', '$."' || k || '"')::VARCHAR, ',' ORDER BY k)
      FROM (SELECT unnest(json_keys(j -> '$.payload')) AS k)) END AS payload_key
  FROM es
)
