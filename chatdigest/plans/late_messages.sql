-- Messages per UTC day of creation, late ones (over a day) and the largest delay.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM chat_messages),
l AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, epoch_us(fetched_at) - epoch_us(ts) AS lag FROM m)
SELECT day, count(*) AS messages, count(*) FILTER (WHERE lag > 86400000000) AS late,
       CAST(max(floor(lag / 1000000.0)) AS BIGINT) AS max_lag_seconds
FROM l GROUP BY day
