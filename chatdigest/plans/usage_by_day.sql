-- Documents per UTC day in the week.
WITH b AS (SELECT max(ingest_date) AS d FROM usage_docs),
wk AS (SELECT CAST(d - CAST(dayofweek(d) AS INTEGER) AS TIMESTAMP) AS lo,
              CAST(d - CAST(dayofweek(d) AS INTEGER) AS TIMESTAMP) + INTERVAL 7 DAY AS hi FROM b),
u AS (SELECT usage_docs.* FROM usage_docs, wk
      WHERE timezone('UTC', ingested_at) >= wk.lo AND timezone('UTC', ingested_at) < wk.hi)
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day, count(*) AS requests FROM u GROUP BY 1
