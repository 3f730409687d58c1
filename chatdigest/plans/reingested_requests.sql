-- Requests stored more than once.
SELECT request_id, count(*) AS copies, min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested,
       count(DISTINCT raw) = 1 AS same_raw
FROM usage_docs WHERE request_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
