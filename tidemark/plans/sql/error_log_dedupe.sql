-- The error log without rerun copies (the smallest id of each payload stays).
WITH {error_docs}
SELECT id, malformacion FROM ep
WHERE shape <> 'uuid' OR id IN (SELECT min(id) FROM ep WHERE shape = 'uuid' GROUP BY payload_key)
