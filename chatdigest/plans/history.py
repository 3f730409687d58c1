"""Jobs over the chat history (``chat_messages``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity, conversations
from ..operators import history as hist
from ..operators.summarize import extractive_summaries
from ..functions.text import build_prompt
from ..session import materialize, new_run_dir
from ..sources import sinks
from ..sources.buckets import merge_into
from ..sources.tables import scan_messages

MESSAGE_COLUMNS = ["message_id", "channel", "author", "content", "ts", "fetched_at"]


def message_history_upsert(spark: SparkSession, folder: str, history_path: str | None = None) -> DataFrame:
    """Merge the message export into a history table keyed by message_id.

    The table lives at ``history_path`` (a fresh folder when not given).  Only
    hash buckets that the export has messages of are rewritten, and merging the
    same export again changes nothing.
    """
    return merge_into(history_path or new_run_dir(spark, "message-history"),
                      scan_messages(spark, folder, MESSAGE_COLUMNS), "message_id", hist.latest_fetches)


def find_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Every summary command with its raw argument."""
    return hist.filter_commands(scan_messages(spark, folder))


def validate_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Every command with validity, requested count and rejection reason."""
    return (hist.validate_count(hist.filter_commands(scan_messages(spark, folder)))
            .select("message_id", "channel", "argument", "valid", "n", "reason"))


def rejection_replies(spark: SparkSession, folder: str, reject_text: str = hist.REJECT_TEXT) -> DataFrame:
    """The reply to every invalid command, addressed to its channel."""
    validated = hist.validate_count(hist.filter_commands(scan_messages(spark, folder)))
    return hist.reject_invalid(validated, reject_text)


def last_n_messages(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The latest n messages of every channel."""
    return hist.last_n_messages(scan_messages(spark, folder), n)


def numbered_history(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The de-duplicated history with per-channel sequence numbers, written
    once under ``out`` because request assembly reads it twice."""
    return materialize(hist.number_history(scan_messages(spark, folder)), f"{out}/numbered-history")


def attach_history(spark: SparkSession, folder: str) -> DataFrame:
    """(request_id, position, message_id) for every valid command's request."""
    numbered = numbered_history(spark, folder, new_run_dir(spark, "attach-history"))
    return hist.attach_history(None, numbered=numbered)


def command_activity_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return activity.command_activity_by_channel(scan_messages(spark, folder))


def channel_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.channel_daily_activity(scan_messages(spark, folder))


def top_message_authors(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return activity.top_message_authors(scan_messages(spark, folder), k)


def late_messages(spark: SparkSession, folder: str, threshold_seconds: int = 86_400) -> DataFrame:
    return activity.late_messages(scan_messages(spark, folder), threshold_seconds)


def command_rejections_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    return activity.command_rejections_by_reason(scan_messages(spark, folder))


def channel_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return activity.channel_keywords(scan_messages(spark, folder), k)


def approx_channel_authors(spark: SparkSession, folder: str) -> DataFrame:
    return activity.approx_channel_authors(scan_messages(spark, folder))


def approx_heavy_channels(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    return activity.approx_heavy_channels(scan_messages(spark, folder), share,
                                          workdir=new_run_dir(spark, "channel-counts"))


def build_requests(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Assemble a request for every valid command and write the request log.

    Writes, under ``out_dir`` (a fresh folder when not given): the requests
    table, the request log as new JSON Lines files, and the rejection replies
    for invalid commands.  Returns the requests.
    """
    out = out_dir or new_run_dir(spark, "build-requests")
    requests, rejections = hist.build_requests(None, numbered=numbered_history(spark, folder, out))
    saved = materialize(requests, f"{out}/requests")
    sinks.write_request_log(saved, f"{out}/request-log", f"batch-{uuid.uuid4().hex[:12]}")
    rejections.write.mode("overwrite").parquet(f"{out}/rejection-replies")
    return saved


def trending_words(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The words that rose most in every channel, week by week."""
    return conversations.trending_words(scan_messages(spark, folder), k)


def conversation_digests(spark: SparkSession, folder: str, gap_seconds: int = 6 * 3600) -> DataFrame:
    """Every channel's history split at long silences, each conversation summarized."""
    return conversations.conversation_digests(scan_messages(spark, folder), new_run_dir(spark, "conversations"),
                                              gap_seconds)


def channel_digest(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Prompt and extractive summary of the latest n messages of every channel."""
    latest = hist.last_n_messages(scan_messages(spark, folder), n)
    item = F.struct("position", "author", "content", F.col("ts").alias("date"))
    chats = (latest.groupBy("channel")
             .agg(F.sort_array(F.collect_list(item)).alias("items"))
             .select("channel", F.transform("items", lambda x: F.struct(
                 x["author"].alias("author"), x["content"].alias("content"),
                 x["date"].alias("date"))).alias("chat")))
    # One small row per channel: written once so the summary's two passes
    # over it do not each recompute the history scan.
    chats = materialize(chats, new_run_dir(spark, "channel-digest"))
    chats = chats.select("channel", "chat", F.size("chat").alias("n_messages"),
                         build_prompt(F.col("chat")).alias("prompt"))
    return (extractive_summaries(chats, ["channel"], keep=["n_messages", "prompt"])
            .select("channel", "n_messages", "prompt", "summary"))
