-- The five words of each channel and week that rose most against the week before.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM chat_messages),
d AS (SELECT channel, content, CAST(timezone('UTC', ts) AS DATE) AS day FROM m),
w AS (
  SELECT channel, CAST(day - CAST(dayofweek(day) AS INTEGER) AS DATE) AS week,
         unnest(list_distinct(list_transform(regexp_extract_all(coalesce(content, ''), '(\p{L}{4,})', 1), lambda x: lower(x)))) AS word
  FROM d
),
c AS (SELECT channel, week, word, count(*) AS messages FROM w GROUP BY ALL),
p AS (
  SELECT c.*, coalesce(b.messages, 0) AS previous
  FROM c LEFT JOIN c b ON b.channel = c.channel AND b.word = c.word AND b.week = c.week - 7
)
SELECT channel, week, CAST(row_number() OVER (PARTITION BY channel, week ORDER BY messages - previous DESC, word) AS INTEGER) AS rank,
       word, messages, previous
FROM p WHERE messages > previous QUALIFY rank <= 5
