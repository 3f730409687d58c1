"""Streaming jobs over a folder of tables, run to completion.

Each job streams one table from its earliest data through the streaming
pipeline with a fresh checkpoint below ``spark.checkpoint.dir``, restarts on
that checkpoint where the job is about resuming, and returns what the
pipeline wrote.  Streams are read from the table files themselves, the way a
file transport holds an exported topic or a collector holds log lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..operators import requests as rq
from ..operators import summarize as sm
from ..session import new_run_dir
from ..sources.tables import channel_directory, passed_over_files, path_exists, request_lines, table_stream_path
from ..sources.topics import Transport, file_transport, read_topic
from ..streaming import alerts, assemble, ingest, live, replies

REQUEST_ROWS = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("chat", schemas.CHAT),
])

REPLY_ROWS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("status", T.StringType()),
])


def read_output(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows written by a stream's batches (none yet gives an empty frame)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _record_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_topic(spark, file_transport(folder), f"{name}[.]parquet", stream=True)


def stream_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed requests of every usable line, streamed from the request log."""
    out = new_run_dir(spark, "stream-request-log")
    lines = ingest.line_stream(spark, table_stream_path(folder, "request_lines"), kind="table")
    ingest.stream_request_log(lines, out, f"{out}/checkpoint")
    return read_output(spark, f"{out}/requests", REQUEST_ROWS)


def _fan_out(spark: SparkSession, folder: str, out: str, runs: int) -> None:
    transport = file_transport(f"{out}/topics")
    for run in range(runs):
        lines = ingest.line_stream(spark, table_stream_path(folder, "request_lines"), kind="table")
        ingest.stream_fan_out(lines, f"{out}/usage-store", transport, "chat-log",
                              f"{out}/rejects", f"{out}/checkpoint", resume=run > 0)


def ingest_log_directory(spark: SparkSession, logs: str, out_dir: str, transport: Transport | None = None,
                         topic: str = "chat-log") -> DataFrame:
    """Ingest the log files below ``logs`` that no earlier run into ``out_dir`` has read.

    Accepted lines go to the usage store and the request topic, the others to
    the rejects with their reason.  Returns every line ingested so far.  Fails
    when a file's name would make Spark skip it, so that no file is left out
    unnoticed.
    """
    skipped = passed_over_files(spark, logs)
    if skipped:
        raise ValueError(f"rename these log files, since names that start with _ or . are not read: {skipped}")
    out = out_dir.rstrip("/")
    lines = ingest.line_stream(spark, logs, kind="lines")
    ingest.stream_fan_out(lines, f"{out}/usage-store", transport or file_transport(f"{out}/topics"), topic,
                          f"{out}/rejects", f"{out}/checkpoint")
    none = spark.createDataFrame([], schemas.REQUEST_LINES)
    stored = read_output(spark, f"{out}/usage-store", rq.add_ingest_envelope(rq.parse_lines(none)).schema)
    return rq.ingest_summary(stored).drop("line_no")


def _stored(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The usage store of a run, also when no line was accepted."""
    events = rq.add_ingest_envelope(rq.parse_lines(request_lines(spark, folder)), request_id=rq.request_id_from_line())
    return spark.read.schema(events.schema).parquet(f"{out}/usage-store")


def stream_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the request log into the usage store and the request topic; one
    row per accepted line telling whether each output holds it."""
    out = new_run_dir(spark, "stream-fan-out")
    _fan_out(spark, folder, out, runs=1)
    store = (_stored(spark, folder, out).select("source_path", "line_no")
             .groupBy("source_path", "line_no").agg((F.count(F.lit(1)) == 1).alias("in_store")))
    topic = (read_topic(spark, file_transport(f"{out}/topics"), "chat-log")
             .select(F.get_json_object(F.col("value").cast("string"), "$.source_path").alias("source_path"),
                     F.get_json_object(F.col("value").cast("string"), "$.line_no").cast("long").alias("line_no"))
             .groupBy("source_path", "line_no").agg((F.count(F.lit(1)) == 1).alias("in_topic")))
    return (store.join(topic, ["source_path", "line_no"], "full")
            .select("source_path", "line_no", F.coalesce("in_store", F.lit(False)).alias("in_store"),
                    F.coalesce("in_topic", F.lit(False)).alias("in_topic")))


def resume_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest stream run, stopped and restarted on its checkpoint; the
    stored documents, one row per accepted line."""
    out = new_run_dir(spark, "resume-ingest")
    _fan_out(spark, folder, out, runs=2)
    return rq.ingest_summary(_stored(spark, folder, out))


def _reply_stream(spark: SparkSession, folder: str, runs: int, backend: sm.Backend | None) -> DataFrame:
    out = new_run_dir(spark, "reply-stream")
    for run in range(runs):
        replies.stream_summaries(_record_stream(spark, folder, "request_records"), out,
                                 file_transport(f"{out}/topics"), "send-to-channel",
                                 f"{out}/checkpoint", backend=backend, resume=run > 0)
    return read_output(spark, f"{out}/replies", REPLY_ROWS)


def extractive_reply_stream(spark: SparkSession, folder: str) -> DataFrame:
    """One extractive summary reply per valid request record, streamed."""
    return _reply_stream(spark, folder, runs=1, backend=None)


def resume_summary_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The extractive reply stream run, stopped and restarted on its checkpoint."""
    return _reply_stream(spark, folder, runs=2, backend=None)


def summarize_request_stream(spark: SparkSession, folder: str, backend: sm.Backend | None = None) -> DataFrame:
    """One model summary reply per valid request record, streamed.

    Uses the offline stand-in backend unless a ``Backend`` is given.
    """
    return _reply_stream(spark, folder, runs=1, backend=backend or sm.local_backend())


def stream_deliver_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Reply records routed to channel outboxes as a stream, restarted once."""
    out = new_run_dir(spark, "stream-deliver")
    directory = channel_directory(spark, folder)
    for run in range(2):
        replies.stream_deliver(_record_stream(spark, folder, "reply_records"), directory, out,
                               f"{out}/checkpoint", resume=run > 0)
    return replies.outbox_view(spark, out).select("partition", "offset", "channel", "text", "outcome", "position")


def live_daily_usage(spark: SparkSession, folder: str, lateness: str = "2 days") -> DataFrame:
    """Daily request counts kept current from the usage stream."""
    out = new_run_dir(spark, "live-daily-usage")
    counts = live.daily_counts_stream(live.usage_stream(spark, table_stream_path(folder, "usage_docs")), lateness)
    live.keep_daily_counts(counts, f"{out}/daily", f"{out}/checkpoint")
    return read_output(spark, f"{out}/daily", schemas.DAILY_REQUESTS)


def stream_requests_from_messages(spark: SparkSession, folder: str, max_buffer: int = 1000) -> DataFrame:
    """Requests assembled from the message stream with a per-channel buffer of recent messages."""
    out = new_run_dir(spark, "assemble-requests")
    messages = (spark.readStream.schema(schemas.CHAT_MESSAGES)
                .parquet(table_stream_path(folder, "chat_messages")))
    assemble.assemble_requests(messages, out, f"{out}/checkpoint", max_buffer)
    return read_output(spark, f"{out}/requests", schemas.ASSEMBLED_REQUEST)


def overdue_reply_alerts(spark: SparkSession, folder: str, timeout: str = alerts.TIMEOUT) -> DataFrame:
    """One alert for every valid command without a reply within ``timeout``, from the streams of messages and replies.

    The streams stop and start again on their checkpoint.  Then rows far ahead in
    time tell that they have ended, so that commands near the end alert too: the
    first moves event time on, and with the second all that was waiting comes out.
    """
    out = new_run_dir(spark, "overdue-replies")
    directory = channel_directory(spark, folder)
    ends = {"chat_messages": "ts", "command_replies": "timestamp"}
    for end in (None, "2999-01-01", "2999-01-02"):
        streams = []
        for name, time in ends.items():
            schema = schemas.TABLES[name]
            row = spark.range(1 if end else 0).select(*(
                F.lit(end if field.name == time else None).cast(field.dataType).alias(field.name) for field in schema))
            row.write.mode("append").parquet(f"{out}/ends/{name}")
            table = spark.readStream.schema(schema).parquet(table_stream_path(folder, name))
            streams.append(table.unionByName(spark.readStream.schema(schema).parquet(f"{out}/ends/{name}")))
        alerts.alert_overdue(alerts.overdue_commands(*streams, directory, timeout), f"{out}/alerts", f"{out}/checkpoint")
    return read_output(spark, f"{out}/alerts", schemas.OVERDUE_COMMAND)
