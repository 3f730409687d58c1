-- Per channel: requests with a summary, a fallback or no call.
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
req AS (SELECT request_id, channel FROM (
          SELECT request_id, channel, row_number() OVER (PARTITION BY request_id
                 ORDER BY ingested_at, channel ASC NULLS LAST, author ASC NULLS LAST, ingest_date, raw) AS rn
          FROM usage_docs WHERE request_id IS NOT NULL) WHERE rn = 1),
out AS (SELECT request_id, CASE WHEN arg_max(text, attempt) IS NOT NULL THEN 'ok' ELSE 'backend_error' END AS status
        FROM cmp GROUP BY 1),
j AS (SELECT req.channel, coalesce(out.status, 'no_call') AS outcome FROM req LEFT JOIN out USING (request_id)
      WHERE req.channel IS NOT NULL)
SELECT channel, count(*) AS requests, count(*) FILTER (WHERE outcome = 'ok') AS ok,
       count(*) FILTER (WHERE outcome = 'backend_error') AS backend_error,
       count(*) FILTER (WHERE outcome = 'no_call') AS no_call,
       CAST(count(*) FILTER (WHERE outcome = 'ok') AS DOUBLE) / count(*) AS ok_rate
FROM j GROUP BY 1
