-- Summary commands of the de-duplicated history with their raw argument.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM chat_messages),
c AS (
  SELECT message_id, channel, author, ts,
         regexp_extract(content, '^!summarize[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+)', 1) AS arg
  FROM m
  WHERE regexp_matches(content, '^!summarize([\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|$)')
)
SELECT message_id, channel, author, ts, nullif(arg, '') AS argument FROM c
