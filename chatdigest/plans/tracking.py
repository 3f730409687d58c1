"""Jobs that follow summary commands to their replies, over the chat history and
the tables that name a request's command (``command_docs``, ``command_responses``,
``command_replies``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import history as hist
from ..operators import tracking as tr
from ..session import materialize, new_run_dir
from ..sources import sinks
from ..sources.tables import channel_directory, read_table, scan_messages
from ..sources.topics import Transport, file_transport, next_batch
from .history import numbered_history


def _answered(spark: SparkSession, folder: str, commands: DataFrame) -> DataFrame:
    return tr.add_reply_time(commands, read_table(spark, folder, "command_replies"), channel_directory(spark, folder))


def request_reply_latency(spark: SparkSession, folder: str) -> DataFrame:
    """How long members waited for their summary, per channel and day."""
    commands = hist.validate_count(hist.filter_commands(scan_messages(spark, folder))).filter("valid")
    return tr.reply_latency(_answered(spark, folder, commands))


def command_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """At which stage summary commands drop out, per day."""
    commands = hist.validate_count(hist.filter_commands(scan_messages(spark, folder)))
    return tr.command_funnel(_answered(spark, folder, commands), read_table(spark, folder, "command_docs"),
                             read_table(spark, folder, "command_responses"))


def requeue_lost_requests(spark: SparkSession, folder: str, transport: Transport | None = None,
                          topic: str = "chat-log") -> DataFrame:
    """Rebuild the request of every valid command without a reply and publish it again.

    Returns the requests with ``lost_at``, the step at which each was lost.
    """
    out = new_run_dir(spark, "requeue")
    transport = transport or file_transport(f"{out}/topics")
    numbered = numbered_history(spark, folder, out)
    lost = materialize(tr.lost_commands(
        _answered(spark, folder, hist.numbered_commands(numbered)), read_table(spark, folder, "command_docs"),
        read_table(spark, folder, "command_responses")), f"{out}/lost")
    requests = materialize(hist.assemble(numbered, lost).join(lost.select("request_id", "lost_at"), "request_id"),
                           f"{out}/requests")
    sinks.publish_requests(requests.drop("lost_at"), transport, topic, next_batch(spark, transport, topic))
    return requests
