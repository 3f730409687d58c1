-- Five most active authors per channel, ties by author.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM chat_messages),
a AS (SELECT channel, author, count(*) AS messages FROM m GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY messages DESC, author) AS rank FROM a)
SELECT channel, CAST(rank AS INTEGER) AS rank, author, messages FROM r WHERE rank <= 5
