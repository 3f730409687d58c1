"""Alerts for summary commands that are left without a reply."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import commands as cmd
from ..operators.history import validate_count
from ..operators.replies import route_replies
from .runner import batch_path, run_stream

TIMEOUT = "5 minutes"
LATENESS = "1 hour"


def _timed(rows: DataFrame, time: str, lateness: str) -> DataFrame:
    """A stream with a watermark that every row moves on, also rows that later filters drop.

    Spark would apply those filters before the watermark; it does not move them
    past a random column.
    """
    return rows.withWatermark(time, lateness).withColumn("_any", F.rand()).filter("_any >= 0").drop("_any")


def overdue_commands(messages: DataFrame, replies: DataFrame, directory: DataFrame, timeout: str = TIMEOUT,
                     lateness: str = LATENESS, command: str = cmd.DEFAULT_COMMAND) -> DataFrame:
    """Valid commands of a message stream without a delivered reply by ``ts`` plus ``timeout``.

    Both streams keep their rows as state until event time has passed the
    timeout; then a command that met no reply comes out.  Rows more than
    ``lateness`` behind the newest of their stream may be dropped.  A command that
    is fetched again comes out once.
    """
    content = F.col("content")
    said = _timed(messages, "ts", lateness).filter(cmd.command_filter(content, command)).select(
        "message_id", "channel", "author", "ts", cmd.command_argument(content, command).alias("argument"))
    asked = validate_count(said).filter("valid").dropDuplicatesWithinWatermark(["message_id"])
    sent = _timed(replies, "timestamp", lateness)
    delivered = (route_replies(sent, directory, keep=("command_id", "timestamp"))
                 .filter(F.col("outcome") == "delivered")
                 .select("command_id", F.col("channel").alias("replied_in"), "timestamp"))
    answers = ((F.col("command_id") == F.col("message_id")) & (F.col("replied_in") == F.col("channel"))
               & (F.col("timestamp") >= F.col("ts")) & (F.col("timestamp") <= F.col("ts") + F.expr(f"INTERVAL {timeout}")))
    return (asked.join(delivered, answers, "left_outer").filter(F.col("command_id").isNull())
            .select("message_id", "channel", "author", "ts"))


def alert_overdue(overdue: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Write each micro-batch's alerts to a folder of its own, which a retry replaces."""

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(out_dir, batch_id))

    return run_stream(overdue, process, checkpoint, trigger)
