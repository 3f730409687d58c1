-- Top five requesters of the week.
WITH b AS (SELECT max(ingest_date) AS d FROM usage_docs),
wk AS (SELECT CAST(d - CAST(dayofweek(d) AS INTEGER) AS TIMESTAMP) AS lo,
              CAST(d - CAST(dayofweek(d) AS INTEGER) AS TIMESTAMP) + INTERVAL 7 DAY AS hi FROM b),
u AS (SELECT usage_docs.* FROM usage_docs, wk
      WHERE timezone('UTC', ingested_at) >= wk.lo AND timezone('UTC', ingested_at) < wk.hi),
c AS (SELECT author, count(*) AS requests FROM u WHERE author IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY requests DESC, author) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, author, requests FROM r WHERE rank <= 5
