-- Messages, commands and requested versus delivered history per channel.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM chat_messages),
num AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY ts, message_id) AS seq FROM m),
c AS (
  SELECT channel, seq,
         coalesce(regexp_matches(content, '^!summarize([\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|$)'), false) AS is_cmd,
         nullif(regexp_extract(content, '^!summarize[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+)', 1), '') AS argument
  FROM num
),
v AS (
  SELECT channel, seq, is_cmd,
         CASE WHEN is_cmd AND coalesce(regexp_matches(argument, '^[0-9]{1,10}$') AND TRY_CAST(argument AS BIGINT) <= 2147483647, false)
              THEN CAST(argument AS BIGINT) END AS n
  FROM c
)
SELECT channel, count(*) AS messages,
       count(*) FILTER (WHERE is_cmd) AS commands,
       count(n) AS valid,
       count(*) FILTER (WHERE is_cmd) - count(n) AS rejected,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS requested,
       CAST(coalesce(sum(CASE WHEN n IS NOT NULL THEN least(n, seq) END), 0) AS BIGINT) AS delivered
FROM v GROUP BY channel
