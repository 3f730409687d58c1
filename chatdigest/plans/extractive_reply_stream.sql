-- One extractive summary reply per usable request record, keyed by channel.
WITH rec AS (SELECT *, try(decode(value)) AS txt FROM request_records),
l AS (
  SELECT partition, "offset", value, txt AS line,
         txt IS NULL OR regexp_matches(txt, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$') AS blank,
         coalesce(json_valid(txt), false) AS ok
  FROM rec
),
p AS (
  SELECT *,
         CASE WHEN ok THEN json_type(line) END AS jt,
         CASE WHEN ok THEN json_type(line, '$.channel') END AS ct,
         CASE WHEN ok THEN json_extract_string(line, '$.channel') END AS cs,
         CASE WHEN ok THEN json_type(line, '$.author') END AS author_type,
         CASE WHEN ok THEN json_extract_string(line, '$.author') END AS a,
         CASE WHEN ok THEN json_type(line, '$.chat') END AS cht,
         CASE WHEN ok AND json_type(line, '$.chat') = 'ARRAY' THEN json_extract(line, '$.chat[*]') END AS elems
  FROM l
),
q AS (
  SELECT *,
         CASE WHEN ct = 'VARCHAR' THEN cs
              WHEN ct IN ('BIGINT', 'UBIGINT') THEN cs
              WHEN ct = 'DOUBLE' AND regexp_matches(cs, '^-?[0-9]+$') THEN cs END AS channel,
         CASE WHEN author_type = 'VARCHAR' THEN a END AS author,
         cht = 'ARRAY' AND NOT coalesce(list_bool_or(list_transform(elems, lambda e: json_type(e) <> 'OBJECT')), false) AS chat_ok
  FROM p
),
r AS (
  SELECT *,
         CASE WHEN blank THEN 'empty'
              WHEN NOT ok THEN 'not_json'
              WHEN jt <> 'OBJECT' THEN 'not_object'
              WHEN channel IS NULL THEN 'no_channel'
              WHEN author IS NULL THEN 'no_author'
              WHEN NOT coalesce(chat_ok, false) THEN 'bad_chat' END AS reason
  FROM q
),
acc AS (
  SELECT partition, "offset", value, line, channel, author,
         list_transform(elems, lambda e: {
           'author': json_extract_string(e, '$.author'),
           'content': json_extract_string(e, '$.content'),
           'date': CASE WHEN regexp_matches(json_extract_string(e, '$.date'),
                                            '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$')
                        THEN try_strptime(
                          CASE WHEN length(json_extract_string(e, '$.date')) = 19
                               THEN json_extract_string(e, '$.date') || '.000000'
                               ELSE rpad(json_extract_string(e, '$.date'), 26, '0') END,
                          '%Y-%m-%d %H:%M:%S.%f') END}) AS chat
  FROM r WHERE reason IS NULL
),
msg AS (SELECT partition, "offset", unnest(chat) AS m, unnest(generate_series(1, len(chat))) AS pos FROM acc),
w AS (
  SELECT partition, "offset", pos,
         unnest(list_distinct(list_transform(regexp_extract_all(coalesce(m.content, ''), '(\p{L}{4,})', 1), lambda x: lower(x)))) AS word
  FROM msg
),
wt AS (SELECT partition, "offset", word, count(*) AS weight FROM w GROUP BY ALL),
sc AS (
  SELECT w.partition, w."offset", w.pos, (1000 * sum(wt.weight)) // count(*) AS score
  FROM w JOIN wt USING (partition, "offset", word) GROUP BY ALL
),
best AS (
  SELECT sc.*, msg.m.content AS content, msg.m.date AS date,
         row_number() OVER (PARTITION BY sc.partition, sc."offset"
                            ORDER BY score DESC, msg.m.date DESC NULLS LAST, sc.pos) AS pick
  FROM sc JOIN msg USING (partition, "offset", pos)
),
s AS (
  SELECT partition, "offset", string_agg(content, chr(10) ORDER BY date ASC NULLS FIRST, pos DESC) AS summary
  FROM best WHERE pick <= 2 GROUP BY ALL
)
SELECT a.partition, a."offset", a.channel AS key, coalesce(s.summary, '') AS value, 'ok' AS status
FROM acc a LEFT JOIN s USING (partition, "offset")
