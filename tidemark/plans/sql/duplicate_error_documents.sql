-- Groups of uuid-shaped documents with equal payloads.
WITH {error_docs}
SELECT min(id) AS first_id, count(*) AS copies, list_sort(list(id)) AS ids FROM ep WHERE shape = 'uuid'
GROUP BY payload_key HAVING count(*) > 1
