"""Jobs over the completion service (``model_responses``) and the reply topic
(``reply_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import completions as cp
from ..operators import conversations
from ..operators import replies as rp
from ..session import new_run_dir
from ..sources import sinks
from ..operators import history as hist
from ..sources.tables import channel_directory, model_responses, scan_messages, usage_docs
from ..sources.topics import file_transport, read_topic


def extract_completions(spark: SparkSession, folder: str) -> DataFrame:
    return cp.extract_completions(model_responses(spark, folder))


def completion_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return cp.completion_outcomes(model_responses(spark, folder))


def response_retry_stats(spark: SparkSession, folder: str) -> DataFrame:
    return cp.response_retry_stats(model_responses(spark, folder), new_run_dir(spark, "retry-stats"))


def token_usage_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return cp.token_usage_by_day(model_responses(spark, folder))


def summary_success_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    usage = usage_docs(spark, folder).select("request_id", "channel", "ingested_at")
    return cp.summary_success_by_channel(usage, model_responses(spark, folder))


def summary_grounding(spark: SparkSession, folder: str) -> DataFrame:
    """The share of each model summary's words that come from the summarized chat."""
    usage = usage_docs(spark, folder).select("request_id", "chat")
    return conversations.summary_grounding(usage, model_responses(spark, folder))


def reply_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic(spark, file_transport(folder), "reply_records.parquet")


def deliver_replies(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Route every reply record and write the per-channel outbox and rejects."""
    out = out_dir or new_run_dir(spark, "deliver-replies")
    routed = rp.route_replies(reply_records(spark, folder), channel_directory(spark, folder))
    numbered = rp.number_outbox(routed)
    numbered.write.mode("overwrite").parquet(f"{out}/routed")
    saved = spark.read.parquet(f"{out}/routed")
    sinks.deliver_replies(saved.filter(F.col("outcome") == "delivered"), f"{out}/outbox")
    sinks.write_rejects(saved.filter(F.col("outcome") != "delivered")
                        .select("partition", "offset", "outcome"), f"{out}/rejects")
    return saved.select("partition", "offset", "channel", "text", "outcome", "position")


def dedupe_reply_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return rp.dedupe_replies(reply_records(spark, folder))


def unroutable_reply_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Reply channels missing from the channel directory, with counts."""
    return rp.unroutable_reply_channels(reply_records(spark, folder), channel_directory(spark, folder))


def request_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Daily funnel from summary commands to stored requests to model outcomes."""
    commands = hist.validate_count(hist.filter_commands(scan_messages(spark, folder)))
    usage = usage_docs(spark, folder).select("request_id")
    return cp.request_funnel(commands, usage, model_responses(spark, folder))
