-- Ten authors with the most messages inside requests' chats.
WITH e AS (SELECT unnest(chat) AS m FROM usage_docs),
c AS (SELECT m.author AS author, count(*) AS messages FROM e WHERE m IS NOT NULL AND m.author IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY messages DESC, author) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, author, messages FROM r WHERE rank <= 10
