-- Prompt per request: transcript lines, a newline and the summary cue.
WITH l AS (
  SELECT source_path, line_no, line AS line,
         line IS NULL OR regexp_matches(line, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$') AS blank,
         coalesce(json_valid(line), false) AS ok
  FROM request_lines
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
  SELECT source_path, line_no, line, channel, author,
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
pr AS (
  SELECT source_path, line_no,
         array_to_string(list_transform(chat, lambda m:
           '[' || coalesce(regexp_replace(strftime(m.date, '%Y-%m-%d %H:%M:%S.%f'), '\.000000$', ''), 'None') || ']'
           || coalesce(m.author, 'None') || ': ' || coalesce(m.content, 'None')), chr(10)) || chr(10) || 'Tl;Dr:' AS prompt
  FROM acc
)
SELECT source_path, line_no, prompt, CAST(length(prompt) AS INTEGER) AS chars, length(prompt) > 3000 AS over_budget FROM pr
