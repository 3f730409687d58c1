"""Sinks: request log, usage store, request and reply topics, outbox, rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.wire import chat_with_text_dates, encode_request_json
from .tables import partition_values
from .topics import Transport, write_topic


def write_request_log(requests: DataFrame, path: str, batch_name: str) -> str:
    """Append requests to the request log as new, complete JSON Lines files.

    Each request becomes one line ``{"channel", "author", "chat", ...}`` with
    dates written as ``yyyy-MM-dd HH:mm:ss.ffffff`` (no fraction on a whole
    second) and nulls kept.  Files go to a new sub-folder named after the
    batch, written whole, so a log watcher never sees a half-written file.
    """
    extra = {}
    if "request_id" in requests.columns:
        extra["request_id"] = F.col("request_id")
    lines = requests.select(encode_request_json(
        F.col("channel"), F.col("author"), F.col("chat"), **extra).alias("value"))
    target = f"{path.rstrip('/')}/{batch_name}"
    lines.write.mode("overwrite").text(target)
    return target


def write_usage_store(usage: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Append usage documents to the store, partitioned by ingest date.

    With a ``batch_id`` the rows form a folder of their own that the write
    replaces whole, so repeating a batch leaves one copy of each document, even
    when the repeat falls on another day.
    """
    if batch_id is None:
        usage.write.mode("append").partitionBy("ingest_date").parquet(path)
        return
    (usage.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("ingest_date").parquet(f"{path.rstrip('/')}/batch_id={batch_id}"))


def next_store_batch(spark: SparkSession, path: str) -> int:
    """The first batch number that the usage store at ``path`` has not used; for one writer at a time."""
    return 1 + max(map(int, partition_values(spark, path, "batch_id")), default=-1)


def usage_event_json(usage: DataFrame) -> DataFrame:
    """One JSON text per usage document, with every field and nulls kept.

    Timestamps keep microseconds; chat dates are written as request logs write
    them, so parsing the text gives back the document.
    """
    cols = []
    for name in usage.columns:
        if name in ("batch_id",):
            continue
        col = F.col(name)
        if name == "chat":
            col = chat_with_text_dates(col)
        cols.append(col.alias(name))
    return usage.select(F.to_json(F.struct(*cols), {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }).alias("json"))


def publish_requests(usage: DataFrame, transport: Transport, topic: str, batch_no: int = 0) -> None:
    """Publish each usage document to the request topic as JSON, without a key."""
    records = usage_event_json(usage).select(
        F.lit(None).cast("binary").alias("key"), F.encode(F.col("json"), "UTF-8").alias("value"))
    write_topic(records, transport, topic, batch_no)


def publish_replies(replies: DataFrame, transport: Transport, topic: str, batch_no: int = 0) -> None:
    """Publish (key, value) replies to the reply topic, keyed by channel, as UTF-8."""
    records = replies.select(F.encode(F.col("key"), "UTF-8").alias("key"),
                             F.encode(F.col("value"), "UTF-8").alias("value"))
    write_topic(records, transport, topic, batch_no)


def write_rejects(rejects: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Append rows that a job could not use, each with its reason."""
    if batch_id is None:
        rejects.write.mode("append").parquet(path)
    else:
        rejects.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id:012d}")


def deliver_replies(routed: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Write delivered replies as a per-channel outbox in consumption order.

    Rows are range-partitioned on (channel, partition, offset), so each file
    holds whole runs of a channel in order and a busy channel is split across
    several files instead of one task.
    """
    ordered = (routed.repartitionByRange("channel", "partition", "offset")
               .sortWithinPartitions("channel", "partition", "offset"))
    target = path if batch_id is None else f"{path.rstrip('/')}/batch={batch_id:012d}"
    ordered.write.mode("append" if batch_id is None else "overwrite").parquet(target)
