-- Token counts per day from completion bodies with a usage object.
WITH t AS (
  SELECT received_at, body FROM model_responses
  WHERE coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' AND json_type(body, '$.usage') = 'OBJECT'
),
v AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS day,
         CASE WHEN json_type(body, '$.usage.prompt_tokens') IN ('BIGINT', 'UBIGINT')
                   OR (json_type(body, '$.usage.prompt_tokens') = 'DOUBLE' AND regexp_matches(json_extract_string(body, '$.usage.prompt_tokens'), '^-?[0-9]+$'))
              THEN TRY_CAST(json_extract_string(body, '$.usage.prompt_tokens') AS BIGINT) ELSE 0 END AS p,
         CASE WHEN json_type(body, '$.usage.completion_tokens') IN ('BIGINT', 'UBIGINT')
                   OR (json_type(body, '$.usage.completion_tokens') = 'DOUBLE' AND regexp_matches(json_extract_string(body, '$.usage.completion_tokens'), '^-?[0-9]+$'))
              THEN TRY_CAST(json_extract_string(body, '$.usage.completion_tokens') AS BIGINT) ELSE 0 END AS c,
         CASE WHEN json_type(body, '$.usage.total_tokens') IN ('BIGINT', 'UBIGINT')
                   OR (json_type(body, '$.usage.total_tokens') = 'DOUBLE' AND regexp_matches(json_extract_string(body, '$.usage.total_tokens'), '^-?[0-9]+$'))
              THEN TRY_CAST(json_extract_string(body, '$.usage.total_tokens') AS BIGINT) ELSE 0 END AS tt
  FROM t
)
SELECT day, count(*) AS responses, CAST(sum(coalesce(p, 0)) AS BIGINT) AS prompt_tokens,
       CAST(sum(coalesce(c, 0)) AS BIGINT) AS completion_tokens, CAST(sum(coalesce(tt, 0)) AS BIGINT) AS total_tokens
FROM v GROUP BY 1
