-- Words of each model summary that occur in the summarized chat.
WITH cmp AS (
  SELECT *,
         CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
                   AND json_type(body, '$.choices[0].text') = 'VARCHAR'
              THEN trim(json_extract_string(body, '$.choices[0].text'), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) END AS text,
         CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
                   AND json_type(body, '$.choices[0].text') = 'VARCHAR'
              THEN json_extract_string(body, '$.choices[0].finish_reason') END AS finish_reason
  FROM model_responses
),
f AS (SELECT request_id, max(attempt) AS attempt FROM cmp GROUP BY 1),
s AS (
  SELECT request_id, list_distinct(list_transform(regexp_extract_all(coalesce(text, ''), '(\p{L}{4,})', 1), lambda x: lower(x))) AS words
  FROM cmp JOIN f USING (request_id, attempt)
  WHERE text IS NOT NULL AND request_id IN (SELECT request_id FROM usage_docs WHERE request_id IS NOT NULL)
),
e AS (SELECT request_id, unnest(chat) AS m FROM usage_docs),
t AS (SELECT DISTINCT request_id, unnest(list_distinct(list_transform(regexp_extract_all(coalesce(m.content, ''), '(\p{L}{4,})', 1), lambda x: lower(x)))) AS word FROM e),
h AS (SELECT s.request_id, count(*) AS n FROM (SELECT request_id, unnest(words) AS word FROM s) s JOIN t USING (request_id, word) GROUP BY 1)
SELECT request_id, len(words) AS summary_words, coalesce(h.n, 0) AS found_words,
       CASE WHEN len(words) > 0 THEN coalesce(h.n, 0) / len(words) END AS share
FROM s LEFT JOIN h USING (request_id)
