-- Valid commands without a delivered reply within five minutes.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM chat_messages),
a AS (
  SELECT message_id, channel, author, ts,
         regexp_extract(content, '^!summarize[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+)', 1) AS argument
  FROM m WHERE regexp_matches(content, '^!summarize([\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|$)')
),
c AS (
  SELECT message_id, channel, author, ts,
         regexp_matches(argument, '^[0-9]{1,10}$') AND coalesce(TRY_CAST(argument AS BIGINT) <= 2147483647, false) AS valid
  FROM a
),
r AS (SELECT command_id, timestamp, try(decode(key)) AS k, try(decode(value)) AS txt FROM command_replies),
w AS (
  SELECT c.message_id, min(r.timestamp) AS answered_at
  FROM c JOIN r ON r.command_id = c.message_id AND r.timestamp >= c.ts AND r.txt IS NOT NULL
       AND regexp_matches(r.k, '^[0-9]{1,19}$') AND CAST(TRY_CAST(r.k AS BIGINT) AS VARCHAR) = c.channel
  WHERE c.channel IN (SELECT channel FROM channel_directory)
  GROUP BY 1
)
SELECT message_id, channel, author, ts
FROM c LEFT JOIN w USING (message_id)
WHERE valid AND (answered_at IS NULL OR answered_at > ts + INTERVAL 5 MINUTE)
