-- Commands that reached each stage, per day.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM chat_messages),
a AS (
  SELECT message_id, channel, ts,
         regexp_extract(content, '^!summarize[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+)', 1) AS argument
  FROM m WHERE regexp_matches(content, '^!summarize([\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|$)')
),
c AS (
  SELECT message_id, channel, ts, CAST(timezone('UTC', ts) AS DATE) AS day,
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
),
cmp AS (
  SELECT *,
         CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
                   AND json_type(body, '$.choices[0].text') = 'VARCHAR'
              THEN trim(json_extract_string(body, '$.choices[0].text'), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) END AS text,
         CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
                   AND json_type(body, '$.choices[0].text') = 'VARCHAR'
              THEN json_extract_string(body, '$.choices[0].finish_reason') END AS finish_reason
  FROM command_responses
),
f AS (SELECT command_id, arg_max(CASE WHEN text IS NULL THEN 0 ELSE 1 END, attempt) AS ok FROM cmp GROUP BY 1),
s AS (
  SELECT c.*, c.valid AND c.message_id IN (SELECT command_id FROM command_docs WHERE command_id IS NOT NULL) AS stored,
         f.ok, w.answered_at
  FROM c LEFT JOIN f ON f.command_id = c.message_id LEFT JOIN w USING (message_id)
)
SELECT day, count(*) AS commands, count(*) FILTER (valid) AS valid, count(*) FILTER (stored) AS stored,
       count(*) FILTER (stored AND ok = 1) AS summarized, count(*) FILTER (stored AND ok = 0) AS fallback,
       count(*) FILTER (stored AND ok IS NOT NULL AND answered_at IS NOT NULL) AS delivered
FROM s GROUP BY day
