-- Lag from command to ingestion per ingest day (late: over one hour).
WITH l AS (
  SELECT ingest_date,
         CASE WHEN len(chat) > 0 AND chat[1].date IS NOT NULL
              THEN CAST(floor((epoch_us(ingested_at) - epoch_us(chat[1].date)) / 1000000.0) AS BIGINT) END AS lag
  FROM usage_docs
)
SELECT ingest_date, count(*) AS documents, count(lag) AS measured,
       count(*) FILTER (WHERE lag > 3600) AS late, max(lag) AS max_lag_seconds
FROM l GROUP BY 1
