-- One row per distinct (key, value) bytes, the earliest record kept.
SELECT arg_min(partition, (partition, "offset")) AS partition,
       arg_min("offset", (partition, "offset")) AS "offset",
       try(decode(key)) AS key, try(decode(value)) AS value, count(*) AS copies
FROM reply_records GROUP BY reply_records.key, reply_records.value
