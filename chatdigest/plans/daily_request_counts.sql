-- Documents, distinct channels and requesters per UTC day.
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day, count(*) AS requests,
       count(DISTINCT channel) AS channels, count(DISTINCT author) AS requesters
FROM usage_docs GROUP BY 1
