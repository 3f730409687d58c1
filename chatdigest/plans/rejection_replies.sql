-- One fixed reply per invalid command.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM chat_messages),
c AS (
  SELECT message_id, channel,
         nullif(regexp_extract(content, '^!summarize[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+)', 1), '') AS argument
  FROM m
  WHERE regexp_matches(content, '^!summarize([\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|$)')
)
SELECT channel, message_id, 'Please enter a whole number.' AS text
FROM c
WHERE NOT coalesce(regexp_matches(argument, '^[0-9]{1,10}$') AND TRY_CAST(argument AS BIGINT) <= 2147483647, false)
