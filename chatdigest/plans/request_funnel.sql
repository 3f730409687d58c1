-- Per UTC day of the command: commands, valid, stored as requests, and stored requests summarized or given the fallback.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM chat_messages),
c AS (
  SELECT channel || ':' || CAST(message_id AS VARCHAR) AS request_id, CAST(timezone('UTC', ts) AS DATE) AS day,
         nullif(regexp_extract(content, '^!summarize[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+)', 1), '') AS argument
  FROM m WHERE regexp_matches(content, '^!summarize([\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|$)')
),
v AS (
  SELECT request_id, day,
         coalesce(regexp_matches(argument, '^[0-9]{1,10}$') AND TRY_CAST(argument AS BIGINT) <= 2147483647, false) AS valid
  FROM c
),
s AS (SELECT DISTINCT request_id FROM usage_docs WHERE request_id IS NOT NULL),
cmp AS (
  SELECT request_id, attempt,
         CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
                   AND json_type(body, '$.choices[0].text') = 'VARCHAR'
              THEN trim(json_extract_string(body, '$.choices[0].text'), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) END AS text
  FROM model_responses
),
o AS (SELECT request_id, CASE WHEN arg_max(text, attempt) IS NOT NULL THEN 'ok' ELSE 'backend_error' END AS status
      FROM cmp GROUP BY 1),
j AS (
  SELECT v.day, v.valid, s.request_id IS NOT NULL AS stored, o.status
  FROM v LEFT JOIN s USING (request_id) LEFT JOIN o USING (request_id)
)
SELECT day, count(*) AS commands, count(*) FILTER (WHERE valid) AS valid,
       count(*) FILTER (WHERE valid AND stored) AS stored,
       count(*) FILTER (WHERE valid AND stored AND status = 'ok') AS summarized,
       count(*) FILTER (WHERE valid AND stored AND status = 'backend_error') AS fallback
FROM j GROUP BY day
