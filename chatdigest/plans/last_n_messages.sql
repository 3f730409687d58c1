-- Latest five messages of every channel, newest first.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM chat_messages),
r AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY ts DESC, message_id DESC) AS position FROM m)
SELECT channel, CAST(position AS INTEGER) AS position, message_id, author, content, ts FROM r WHERE position <= 5
