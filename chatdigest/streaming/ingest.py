"""Request log ingest as a stream: typed requests, usage store and request topic.

The log is read as complete files, either raw JSON Lines files (each file read
whole so every line keeps its number) or a table of already collected lines
(source_path, line_no, line).  Spark's file source never re-reads a file it
has processed, so writers must add new complete files rather than append to
existing ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import requests as rq
from ..session import prepare
from ..sources import sinks
from ..sources.tables import lines_of_files
from ..sources.topics import Transport
from .runner import batch_path, run_stream, stream_resume


def line_stream(spark: SparkSession, path: str, kind: str = "files", source_root: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Request log lines as a stream of (source_path, line_no, line).

    ``kind`` is ``files`` for a folder of JSON Lines log files, ``lines`` for the
    same read line by line, which takes files of any size but leaves ``line_no``
    null, or ``table`` for Parquet files holding collected lines.
    """
    prepare(spark)
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if kind == "table":
        return reader.schema(schemas.REQUEST_LINES).parquet(path)
    if kind == "lines":
        # Files count as new whatever their age, so that late arrivals are not passed over.
        files = (reader.option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
                 .text(path, lineSep="\n"))
        return files.select(F.col("_metadata.file_path").alias("source_path"),
                            F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))
    files = reader.text(path, wholetext=True)
    return lines_of_files(files, path, source_root)


def stream_request_log(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                       resume: bool = False):
    """Parse every new line; typed requests and rejects go to batch folders."""
    out = out_dir.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = rq.parse_lines(batch).persist()
        (parsed.filter(F.col("reason").isNull())
         .select("source_path", "line_no", "channel", "author", "chat")
         .write.mode("overwrite").parquet(batch_path(f"{out}/requests", batch_id)))
        sinks.write_rejects(parsed.filter(F.col("reason").isNotNull())
                            .select("source_path", "line_no", "reason"), f"{out}/rejects", batch_id)
        parsed.unpersist()

    return (stream_resume if resume else run_stream)(lines, process, checkpoint, trigger)


def stream_fan_out(lines: DataFrame, store_path: str, transport: Transport, topic: str,
                   rejects_path: str, checkpoint: str, echo_rows: int = 0, trigger: dict | None = None,
                   resume: bool = False):
    """Send every ingested event to the usage store and the request topic.

    Per micro-batch: the store write replaces the batch's own partitions
    (idempotent by batch id), the topic receives the batch as batch number
    ``batch_id`` (replaced on retry with the file transport, at least once with
    Kafka; records carry source_path and line_no so consumers can drop
    repeats), and ``echo_rows`` > 0 prints at most that many events.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = rq.parse_lines(batch).persist()
        now = F.lit(dt.datetime.now(dt.timezone.utc))  # the same in the store and the topic
        docs = rq.add_ingest_envelope(parsed.filter(F.col("reason").isNull()), now, request_id=rq.request_id_from_line())
        sinks.write_usage_store(docs, store_path, batch_id)
        sinks.publish_requests(docs, transport, topic, batch_no=batch_id)
        sinks.write_rejects(parsed.filter(F.col("reason").isNotNull())
                            .select("source_path", "line_no", "reason"), rejects_path, batch_id)
        if echo_rows > 0:
            docs.select("ingested_at", "channel", "author", "source_path", "line_no").show(echo_rows, truncate=False)
        parsed.unpersist()

    return (stream_resume if resume else run_stream)(lines, process, checkpoint, trigger)
