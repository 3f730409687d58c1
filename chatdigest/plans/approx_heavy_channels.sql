-- Channels with more than 1% of all messages (exact counts).
WITH m AS (SELECT DISTINCT ON (message_id) * FROM chat_messages),
c AS (SELECT channel, count(*) AS messages FROM m GROUP BY channel)
SELECT channel, messages FROM c WHERE messages > 0.01 * (SELECT sum(messages) FROM c)
