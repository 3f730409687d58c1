"""Jobs over request log lines (``request_lines``) and the request topic
(``request_records``)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import requests as rq
from ..operators import summarize as sm
from ..session import materialize, new_run_dir
from ..sources import sinks
from ..sources.tables import request_lines
from ..sources.topics import Transport, file_transport, next_batch, read_topic


def parse_request_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed requests of every usable request log line."""
    return rq.parse_request_lines(request_lines(spark, folder))


def request_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every unusable request log line with the reason."""
    return rq.request_line_rejects(request_lines(spark, folder))


def request_log_roundtrip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Re-encode parsed requests as request log lines and write them as JSON Lines."""
    out = out_dir or new_run_dir(spark, "request-log-roundtrip")
    encoded = materialize(rq.request_log_lines(rq.parse_request_lines(request_lines(spark, folder))),
                          f"{out}/encoded")
    encoded.select(F.col("json").alias("value")).write.mode("overwrite").text(f"{out}/request-log")
    return encoded


def records_transport(folder: str) -> tuple[Transport, str]:
    """The exported request topic of a table folder, as a file transport."""
    return file_transport(folder), "request_records.parquet"


def decode_request_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every request topic record decoded, with a reason when unusable."""
    transport, topic = records_transport(folder)
    decoded = rq.decode_request_records(read_topic(spark, transport, topic))
    return decoded.select("partition", "offset", "channel", "author",
                          F.size("chat").alias("n_messages"), "reason")


def render_message_lines(spark: SparkSession, folder: str) -> DataFrame:
    return rq.render_message_lines(rq.parse_request_lines(request_lines(spark, folder)))


def build_prompts(spark: SparkSession, folder: str, budget: int = rq.DEFAULT_BUDGET) -> DataFrame:
    return rq.build_prompts(rq.parse_request_lines(request_lines(spark, folder)), budget)


def extractive_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The deterministic two-message summary of every usable request line."""
    requests = rq.parse_request_lines(request_lines(spark, folder))
    return sm.extractive_summaries(requests, ["source_path", "line_no"])


def ingest_request_log(spark: SparkSession, folder: str, out_dir: str | None = None,
                       transport: Transport | None = None, topic: str = "chat-log",
                       echo_rows: int = 0) -> DataFrame:
    """Ingest request log lines into the usage store and the request topic.

    Usable lines get the ingest envelope and are appended to the usage store
    (partitioned by ingest date) and published, without a key, to the request
    topic; the others go to a rejects table with their reason.  ``echo_rows``
    prints that many ingested documents to the console (none by default).
    Returns one row per line ingested by this run; what earlier runs stored
    and published in the same place stays as it is.
    """
    out = out_dir or new_run_dir(spark, "ingest")
    transport = transport or file_transport(f"{out}/topics")
    run_no = sinks.next_store_batch(spark, f"{out}/usage-store")
    # Parsed once for both outputs; the cache is dropped once both are written
    # (a lost executor's blocks are recomputed from the lines).
    parsed = rq.parse_lines(request_lines(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        usable = parsed.filter(F.col("reason").isNull())
        docs = rq.add_ingest_envelope(usable, request_id=rq.request_id_from_line())
        sinks.write_usage_store(docs, f"{out}/usage-store", run_no)
        sinks.write_rejects(parsed.filter(F.col("reason").isNotNull())
                            .select("source_path", "line_no", "reason"), f"{out}/rejects")
    finally:
        parsed.unpersist()
    stored = spark.read.schema(docs.schema).parquet(f"{out}/usage-store/batch_id={run_no}")
    sinks.publish_requests(stored, transport, topic, next_batch(spark, transport, topic))
    if echo_rows:
        stored.select("ingested_at", "channel", "author").show(echo_rows, truncate=False)
    return rq.ingest_summary(stored)


def model_summaries(spark: SparkSession, folder: str, backend: sm.Backend | None = None,
                    budget: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Summarize every usable request line with a language-model backend.

    One call per request with the summary sampling parameters; any failure
    gives the fallback text and status ``backend_error``.  The default backend
    is the offline extractive stand-in; pass a ``Backend`` for a hosted model.
    Results are written out once so the paid calls are never repeated.
    """
    out = out_dir or new_run_dir(spark, "model-summaries")
    requests = rq.parse_request_lines(request_lines(spark, folder)).withColumn(
        "request_key", F.concat_ws(":", "source_path", F.col("line_no").cast("string")))
    keep = ["source_path", "line_no"]
    prompts = sm.prompts_of(requests, "request_key", keep)
    done = sm.summarize_with_fallback(prompts, "request_key", backend or sm.local_backend(), budget=budget, keep=keep)
    return materialize(done.select("source_path", "line_no", "status", "attempts", "summary"),
                       f"{out}/summaries")


def chunked_summaries(spark: SparkSession, folder: str, backend: sm.Backend | None = None,
                      budget: int = rq.DEFAULT_BUDGET, out_dir: str | None = None) -> DataFrame:
    """Summarize long histories chunk by chunk until the result fits the budget."""
    out = out_dir or new_run_dir(spark, "chunked-summaries")
    requests = materialize(rq.parse_request_lines(request_lines(spark, folder)).withColumn(
        "request_key", F.concat_ws(":", "source_path", F.col("line_no").cast("string"))), f"{out}/requests")
    done = sm.chunked_summaries(requests, "request_key", backend or sm.local_backend(), budget, out)
    return (requests.select("request_key", "source_path", "line_no").join(done, "request_key")
            .select("source_path", "line_no", "rounds", "status", "summary"))
