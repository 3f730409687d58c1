-- Every command with validity, count and rejection reason.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM chat_messages),
c AS (
  SELECT message_id, channel,
         nullif(regexp_extract(content, '^!summarize[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+)', 1), '') AS argument
  FROM m
  WHERE regexp_matches(content, '^!summarize([\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|$)')
),
v AS (
  SELECT *, coalesce(regexp_matches(argument, '^[0-9]{1,10}$')
                     AND TRY_CAST(argument AS BIGINT) <= 2147483647, false) AS valid
  FROM c
)
SELECT message_id, channel, argument, valid,
       CASE WHEN valid THEN CAST(argument AS INTEGER) END AS n,
       CASE WHEN argument IS NULL THEN 'missing'
            WHEN valid THEN NULL
            WHEN regexp_matches(argument, '^[0-9]+$') THEN 'too_large'
            ELSE 'not_digits' END AS reason
FROM v
