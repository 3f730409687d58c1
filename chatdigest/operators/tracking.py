"""Following summary commands from the chat to the delivered reply.

Documents, completion calls and replies name their command by its message id,
so every join here is on an evenly spread key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .completions import completion_outcomes
from .replies import route_replies


def add_reply_time(commands: DataFrame, replies: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``answered_at`` to commands: when the first reply to each came, else null.

    A reply answers the command it names when it can be delivered, to the
    command's own channel, and was not published before the command.
    """
    delivered = (route_replies(replies, directory, keep=("command_id", "timestamp"))
                 .filter(F.col("outcome") == "delivered")
                 .select(F.col("command_id").alias("message_id"), "channel", "timestamp"))
    first = (commands.select("message_id", "channel", "ts").join(delivered, ["message_id", "channel"])
             .filter(F.col("timestamp") >= F.col("ts"))
             .groupBy("message_id").agg(F.min("timestamp").alias("answered_at")))
    return commands.join(first, "message_id", "left")


def reply_latency(answered: DataFrame) -> DataFrame:
    """Per channel and day: commands, answered ones, and how long the answers took.

    The 95th percentile is the smallest wait that at least 95% of the answered
    commands do not exceed.
    """
    waits = answered.select("channel", F.to_date("ts").alias("day"),
                            (F.unix_micros("answered_at") - F.unix_micros("ts")).alias("wait"))
    group = Window.partitionBy("channel", "day")
    rank = F.row_number().over(group.orderBy(F.col("wait").asc_nulls_last()))
    share = waits.withColumn("in_top", rank * 100 >= F.count("wait").over(group) * 95)
    return share.groupBy("channel", "day").agg(
        F.count(F.lit(1)).alias("commands"),
        F.count("wait").alias("answered"),
        (F.avg("wait") / 1e6).alias("mean_seconds"),
        (F.min(F.when(F.col("in_top"), F.col("wait"))) / 1e6).alias("p95_seconds"),
        (F.max("wait") / 1e6).alias("max_seconds"))


def command_funnel(answered: DataFrame, docs: DataFrame, responses: DataFrame) -> DataFrame:
    """Per day of the command: how many commands reached each stage.

    Stages: all commands, valid ones, those stored as requests, those with a
    model summary or the fallback text, and those whose reply was delivered.
    ``answered`` holds all commands with ``valid`` and ``answered_at``.
    """
    stored = docs.select(F.col("command_id").alias("message_id")).distinct().withColumn("stored", F.lit(True))
    outcome = (completion_outcomes(responses.withColumnRenamed("command_id", "request_id"))
               .select(F.col("request_id").alias("message_id"), "status"))
    joined = answered.join(stored, "message_id", "left").join(outcome, "message_id", "left")
    kept = F.col("valid") & F.col("stored")

    def number(condition):
        return F.count(F.when(condition, 1))

    return joined.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("commands"),
        number(F.col("valid")).alias("valid"),
        number(kept).alias("stored"),
        number(kept & (F.col("status") == "ok")).alias("summarized"),
        number(kept & (F.col("status") == "backend_error")).alias("fallback"),
        number(kept & F.col("status").isNotNull() & F.col("answered_at").isNotNull()).alias("delivered"))


def lost_commands(answered: DataFrame, docs: DataFrame, responses: DataFrame) -> DataFrame:
    """Valid commands without a reply, with ``lost_at``: the step that came to nothing.

    ``ingest`` when no document was stored, ``summary`` when the completion
    service was never called, else ``delivery``.
    """
    stored = docs.select(F.col("command_id").alias("message_id")).distinct().withColumn("stored", F.lit(True))
    called = responses.select(F.col("command_id").alias("message_id")).distinct().withColumn("called", F.lit(True))
    return (answered.filter(F.col("valid") & F.col("answered_at").isNull())
            .join(stored, "message_id", "left").join(called, "message_id", "left")
            .withColumn("lost_at", F.when(F.col("stored").isNull(), F.lit("ingest"))
                        .when(F.col("called").isNull(), F.lit("summary")).otherwise(F.lit("delivery")))
            .drop("stored", "called", "answered_at"))
