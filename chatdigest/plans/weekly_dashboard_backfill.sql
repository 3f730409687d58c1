-- The four dashboard panels for every Sunday-starting week.
WITH u AS (SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) AS day FROM usage_docs),
w AS (SELECT *, CAST(day - CAST(dayofweek(day) AS INTEGER) AS DATE) AS week FROM u),
d AS (SELECT week, strftime(day, '%Y-%m-%d') AS key, count(*) AS n FROM w GROUP BY 1, 2),
c AS (SELECT week, channel AS key, count(*) AS n FROM w WHERE channel IS NOT NULL GROUP BY 1, 2),
a AS (SELECT week, author AS key, count(*) AS n FROM w WHERE author IS NOT NULL GROUP BY 1, 2),
cr AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY n DESC, key) AS rank FROM c),
ar AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY n DESC, key) AS rank FROM a)
SELECT week, 'total' AS panel, 1 AS rank, CAST(NULL AS VARCHAR) AS key, count(*) AS n FROM w GROUP BY week
UNION ALL SELECT week, 'day', CAST(row_number() OVER (PARTITION BY week ORDER BY key) AS INTEGER), key, n FROM d
UNION ALL SELECT week, 'channel', CAST(rank AS INTEGER), key, n FROM cr WHERE rank <= 5
UNION ALL SELECT week, 'channel', 6, 'Other', CAST(sum(n) AS BIGINT) FROM cr WHERE rank > 5 GROUP BY week HAVING sum(n) > 0
UNION ALL SELECT week, 'author', CAST(rank AS INTEGER), key, n FROM ar WHERE rank <= 5
