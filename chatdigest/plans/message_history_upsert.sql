-- One row per message_id, the latest fetch winning.
SELECT message_id, channel, author, content, ts, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY fetched_at DESC) AS r FROM chat_messages)
WHERE r = 1
