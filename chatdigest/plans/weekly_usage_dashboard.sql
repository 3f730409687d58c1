-- The four dashboard panels for the week of the newest ingest date.
WITH b AS (SELECT max(ingest_date) AS d FROM usage_docs),
wk AS (SELECT CAST(d - CAST(dayofweek(d) AS INTEGER) AS TIMESTAMP) AS lo,
              CAST(d - CAST(dayofweek(d) AS INTEGER) AS TIMESTAMP) + INTERVAL 7 DAY AS hi FROM b),
u AS (SELECT usage_docs.* FROM usage_docs, wk
      WHERE timezone('UTC', ingested_at) >= wk.lo AND timezone('UTC', ingested_at) < wk.hi),
d AS (SELECT strftime(timezone('UTC', ingested_at), '%Y-%m-%d') AS key, count(*) AS n FROM u GROUP BY 1),
c AS (SELECT channel AS key, count(*) AS n FROM u WHERE channel IS NOT NULL GROUP BY 1),
a AS (SELECT author AS key, count(*) AS n FROM u WHERE author IS NOT NULL GROUP BY 1),
cr AS (SELECT *, row_number() OVER (ORDER BY n DESC, key) AS rank FROM c),
ar AS (SELECT *, row_number() OVER (ORDER BY n DESC, key) AS rank FROM a)
SELECT 'total' AS panel, 1 AS rank, CAST(NULL AS VARCHAR) AS key, (SELECT count(*) FROM u) AS n
UNION ALL SELECT 'day', CAST(row_number() OVER (ORDER BY key) AS INTEGER), key, n FROM d
UNION ALL SELECT 'channel', CAST(rank AS INTEGER), key, n FROM cr WHERE rank <= 5
UNION ALL SELECT 'channel', 6, 'Other', CAST(sum(n) AS BIGINT) FROM cr WHERE rank > 5 HAVING sum(n) > 0
UNION ALL SELECT 'author', CAST(rank AS INTEGER), key, n FROM ar WHERE rank <= 5
