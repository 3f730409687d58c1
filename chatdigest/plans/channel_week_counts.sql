-- Documents and distinct requesters per channel and Sunday-starting week.
WITH u AS (SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) AS day FROM usage_docs WHERE channel IS NOT NULL)
SELECT channel, CAST(day - CAST(dayofweek(day) AS INTEGER) AS DATE) AS week, count(*) AS requests,
       count(DISTINCT author) AS requesters
FROM u GROUP BY 1, 2
