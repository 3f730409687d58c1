-- Requests per UTC day of ingested_at over the whole store.
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day, count(*) AS requests FROM usage_docs GROUP BY 1
