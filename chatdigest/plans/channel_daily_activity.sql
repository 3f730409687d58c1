-- Messages and distinct authors per channel and UTC day.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM chat_messages)
SELECT channel, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS messages,
       count(DISTINCT author) AS authors, min(ts) AS first_ts, max(ts) AS last_ts
FROM m GROUP BY 1, 2
