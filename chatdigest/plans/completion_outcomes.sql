-- Final summary per request from its last attempt, else the fallback text.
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
f AS (SELECT request_id, count(*) AS attempts, max(attempt) AS final_attempt, arg_max(text, attempt) AS text
      FROM cmp GROUP BY 1)
SELECT request_id, attempts, final_attempt,
       CASE WHEN text IS NOT NULL THEN 'ok' ELSE 'backend_error' END AS status,
       coalesce(text, 'Too many messages were requested, please try a smaller number.') AS summary
FROM f
