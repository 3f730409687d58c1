-- One document per request_id: the earliest ingested (ties: with a channel, then an author), with the copy count.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY request_id
                               ORDER BY ingested_at, channel ASC NULLS LAST, author ASC NULLS LAST, ingest_date, raw) AS rn,
         count(*) OVER (PARTITION BY request_id) AS copies
  FROM usage_docs WHERE request_id IS NOT NULL
)
SELECT request_id, channel, author, ingested_at, ingest_date, raw, copies FROM r WHERE rn = 1
