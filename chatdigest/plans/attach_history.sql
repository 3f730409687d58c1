-- (request, message) pairs: each valid command with n > 0 and its latest min(n, k) messages.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM chat_messages),
num AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY ts, message_id) AS seq FROM m),
c AS (
  SELECT channel, message_id, seq,
         nullif(regexp_extract(content, '^!summarize[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+)', 1), '') AS argument
  FROM num
  WHERE regexp_matches(content, '^!summarize([\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|$)')
),
v AS (
  SELECT channel, message_id, seq, CAST(argument AS BIGINT) AS n FROM c
  WHERE coalesce(regexp_matches(argument, '^[0-9]{1,10}$') AND TRY_CAST(argument AS BIGINT) <= 2147483647, false)
)
SELECT v.channel || ':' || CAST(v.message_id AS VARCHAR) AS request_id,
       CAST(v.seq - h.seq + 1 AS INTEGER) AS position, h.message_id
FROM v JOIN num h ON h.channel = v.channel AND h.seq <= v.seq AND h.seq > v.seq - v.n
WHERE v.n > 0
