-- Reply channel ids (valid keys) that the channel directory does not list.
WITH d AS (
  SELECT try(decode(key)) AS k, "timestamp" AS t FROM reply_records
),
c AS (
  SELECT CAST(CAST(k AS BIGINT) AS VARCHAR) AS channel, t FROM d
  WHERE regexp_matches(k, '^[0-9]{1,19}$') AND TRY_CAST(k AS BIGINT) IS NOT NULL
)
SELECT channel, count(*) AS replies, min(t) AS first_seen, max(t) AS last_seen
FROM c WHERE channel NOT IN (SELECT channel FROM channel_directory)
GROUP BY channel
