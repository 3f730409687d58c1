-- Ten words found in the most messages of each channel, ties by word.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM chat_messages),
w AS (
  SELECT channel, message_id,
         unnest(list_distinct(list_transform(regexp_extract_all(coalesce(content, ''), '(\p{L}{4,})', 1), lambda x: lower(x)))) AS word
  FROM m
),
c AS (SELECT channel, word, count(*) AS messages FROM w GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY messages DESC, word) AS rank FROM c)
SELECT channel, CAST(rank AS INTEGER) AS rank, word, messages FROM r WHERE rank <= 10
