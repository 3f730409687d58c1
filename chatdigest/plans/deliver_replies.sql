-- Every reply record routed to a known channel, with outbox positions.
WITH d AS (
  SELECT partition, "offset", try(decode(key)) AS k, try(decode(value)) AS txt, value FROM reply_records
),
c AS (
  SELECT *, CASE WHEN regexp_matches(k, '^[0-9]{1,19}$') AND TRY_CAST(k AS BIGINT) IS NOT NULL
                 THEN CAST(CAST(k AS BIGINT) AS VARCHAR) END AS ch FROM d
),
o AS (
  SELECT c.*, CASE WHEN ch IS NULL THEN 'bad_key'
                   WHEN txt IS NULL THEN 'bad_value'
                   WHEN ch NOT IN (SELECT channel FROM channel_directory) THEN 'unknown_channel'
                   ELSE 'delivered' END AS outcome
  FROM c
)
SELECT partition, "offset", CASE WHEN outcome = 'delivered' THEN ch END AS channel,
       CASE WHEN outcome = 'delivered' THEN txt END AS text, outcome,
       CASE WHEN outcome = 'delivered'
            THEN row_number() OVER (PARTITION BY outcome = 'delivered', ch ORDER BY partition, "offset") END AS position
FROM o
