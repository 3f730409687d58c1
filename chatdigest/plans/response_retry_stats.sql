-- Daily health of the completion service.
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
d AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS calls,
         count(*) FILTER (WHERE attempt > 1) AS retries,
         count(*) FILTER (WHERE status IS NULL) AS timeouts,
         count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS errors,
         count(*) FILTER (WHERE status = 200 AND text IS NULL) AS empty_choices
  FROM cmp GROUP BY 1
),
fin AS (
  SELECT request_id, arg_max(text, attempt) AS text, arg_max(received_at, attempt) AS at_time,
         max(attempt) AS a, arg_max(text IS NULL, attempt) AS failed
  FROM cmp GROUP BY 1
),
f AS (SELECT CAST(timezone('UTC', at_time) AS DATE) AS day, count(*) AS failed_requests FROM fin WHERE failed GROUP BY 1)
SELECT d.*, CAST(coalesce(f.failed_requests, 0) AS BIGINT) AS failed_requests FROM d LEFT JOIN f USING (day)
