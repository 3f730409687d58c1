"""Channel activity reports over the chat history.

All of them count each message once (rows sharing a message_id are copies)
and aggregate with Spark's partial aggregation, so a hot channel is combined
inside every task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import commands as cmd
from ..functions.text import words
from .history import filter_commands, number_history, unique_messages, validate_count

DAY_MICROS = 86_400_000_000


def command_activity_by_channel(messages: DataFrame, command: str = cmd.DEFAULT_COMMAND) -> DataFrame:
    """Messages, commands, valid and rejected commands, and messages requested
    versus delivered (min(n, k) per valid command), per channel."""
    numbered = number_history(messages)
    flagged = numbered.withColumn("is_cmd", cmd.is_command(F.col("content"), command))
    arg = cmd.command_argument(F.col("content"), command)
    n = F.when(F.col("is_cmd"), cmd.message_count(arg))
    rows = flagged.select("channel", "seq", "is_cmd", n.alias("n"))
    return (rows.groupBy("channel").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("is_cmd"), 1)).alias("commands"),
        F.count("n").alias("valid"),
        F.coalesce(F.sum(F.col("n").cast("long")), F.lit(0)).alias("requested"),
        # least() skips nulls, so rows that are not valid commands are excluded explicitly.
        F.coalesce(F.sum(F.when(F.col("n").isNotNull(), F.least(F.col("n").cast("long"), F.col("seq")))),
                   F.lit(0)).alias("delivered"),
    ).select("channel", "messages", "commands", "valid",
             (F.col("commands") - F.col("valid")).alias("rejected"), "requested", "delivered"))


def channel_daily_activity(messages: DataFrame) -> DataFrame:
    """Messages, distinct authors and first/last time per channel and UTC day."""
    return (unique_messages(messages, ("channel", "author", "ts"))
            .groupBy("channel", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.countDistinct("author").alias("authors"),
                 F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def top_message_authors(messages: DataFrame, k: int = 5) -> DataFrame:
    """The k most active authors of every channel, ties by author (code points)."""
    counts = unique_messages(messages, ("channel", "author")).groupBy("channel", "author").agg(F.count(F.lit(1)).alias("messages"))
    w = Window.partitionBy("channel").orderBy(F.col("messages").desc(), F.col("author"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("channel", "rank", "author", "messages"))


def late_messages(messages: DataFrame, threshold_seconds: int = 86_400) -> DataFrame:
    """Per UTC day of creation: messages, those fetched more than the threshold
    after creation, and the largest delay in whole seconds (rounded down)."""
    lag = F.unix_micros("fetched_at") - F.unix_micros("ts")
    lag_seconds = F.floor(lag / F.lit(1_000_000)).cast("long")
    return (unique_messages(messages, ("ts", "fetched_at"))
            .select(F.to_date("ts").alias("day"), lag.alias("lag"), lag_seconds.alias("lag_s"))
            .groupBy("day").agg(
                F.count(F.lit(1)).alias("messages"),
                F.count(F.when(F.col("lag") > F.lit(threshold_seconds * 1_000_000), 1)).alias("late"),
                F.max("lag_s").alias("max_lag_seconds")))


def command_rejections_by_reason(messages: DataFrame, command: str = cmd.DEFAULT_COMMAND) -> DataFrame:
    """Rejected commands per channel and reason (missing, not_digits, too_large)."""
    return (validate_count(filter_commands(messages, command))
            .filter(~F.col("valid"))
            .groupBy("channel", "reason").agg(F.count(F.lit(1)).alias("commands")))


def message_words(messages: DataFrame) -> DataFrame:
    """(channel, message_id, word) for every distinct word of every message."""
    return (unique_messages(messages, ("channel", "content"))
            .select("channel", "message_id", F.explode(words(F.col("content"))).alias("word")))


def channel_keywords(messages: DataFrame, k: int = 10) -> DataFrame:
    """The k words found in the most messages of each channel, ties by word."""
    counts = message_words(messages).groupBy("channel", "word").agg(F.count(F.lit(1)).alias("messages"))
    w = Window.partitionBy("channel").orderBy(F.col("messages").desc(), F.col("word"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("channel", "rank", "word", "messages"))


def approx_channel_authors(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors (HyperLogLog++, relative error ``rsd``) and
    exact message count per channel.

    Copies of a row carry the same author, so the sketch needs no
    de-duplication; the message count does.
    """
    authors = messages.groupBy("channel").agg(F.approx_count_distinct("author", rsd).alias("authors"))
    counts = unique_messages(messages, ("channel",)).groupBy("channel").agg(
        F.count(F.lit(1)).alias("messages"))
    return authors.join(counts, "channel").select("channel", "authors", "messages")


def approx_heavy_channels(messages: DataFrame, share: float = 0.01, workdir: str | None = None) -> DataFrame:
    """Channels holding more than ``share`` of all messages, with their counts.

    Per-channel counts come from partially aggregated counts, so the shuffle
    carries one row per channel and task.  The total is a global sum over
    them, returned to the driver as a single number, so no task ever holds
    every channel.  With a ``workdir`` the counts (one row per channel) are
    written there once; without it they are computed again for the filter.
    The counts are exact, which is within any error the report allows.
    """
    per_channel = (unique_messages(messages, ("channel",))
                   .groupBy("channel").agg(F.count(F.lit(1)).alias("messages")))
    if workdir is not None:
        per_channel.write.mode("overwrite").parquet(workdir)
        per_channel = per_channel.sparkSession.read.parquet(workdir)
    total = per_channel.agg(F.coalesce(F.sum("messages"), F.lit(0))).first()[0]
    return per_channel.filter(F.col("messages") > F.lit(share * total)).select("channel", "messages")
