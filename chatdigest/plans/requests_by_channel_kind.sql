-- Weekly requests by directory kind of the channel and archived state at ingest time.
WITH u AS (
  SELECT u.channel, u.ingested_at, CAST(timezone('UTC', u.ingested_at) AS DATE) AS day,
         coalesce(d.kind, 'unlisted') AS kind,
         coalesce(d.archived_at <= u.ingested_at, false) AS archived
  FROM usage_docs u LEFT JOIN channel_directory d ON d.channel = u.channel
  WHERE u.channel IS NOT NULL
)
SELECT CAST(day - CAST(dayofweek(day) AS INTEGER) AS DATE) AS week, kind, archived, count(*) AS requests
FROM u GROUP BY 1, 2, 3
