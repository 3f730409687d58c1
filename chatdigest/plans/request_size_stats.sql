-- Request sizes per channel.
WITH s AS (SELECT channel, CAST(coalesce(len(chat), 0) AS INTEGER) AS size FROM usage_docs WHERE channel IS NOT NULL)
SELECT channel, count(*) AS requests, count(*) FILTER (WHERE size = 0) AS empty,
       CAST(avg(size) AS DOUBLE) AS mean_size, max(size) AS max_size
FROM s GROUP BY 1
