"""Reply streams: summaries to the reply topic, and replies to channel outboxes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import replies as rp
from ..operators import requests as rq
from ..operators import summarize as sm
from ..sources import sinks
from ..sources.topics import Transport
from .runner import batch_path, run_stream, stream_resume


def stream_summaries(records: DataFrame, out_dir: str, reply_transport: Transport, reply_topic: str,
                     checkpoint: str, backend: sm.Backend | None = None, budget: int | None = None,
                     trigger: dict | None = None, resume: bool = False):
    """Summarize every valid request record and publish one reply per record.

    With no ``backend`` the deterministic extractive method is used.  Each
    micro-batch writes its replies (partition, offset, key, value, status) to
    its own batch folder first and publishes from that copy, so model calls are
    made once per batch and a retried batch replaces its output.  Unusable
    records go to the rejects folder with their reason.
    """
    out = out_dir.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = rq.decode_request_records(batch).persist()
        valid = decoded.filter(F.col("reason").isNull()).select("partition", "offset", "channel", "chat")
        if backend is None:
            summaries = sm.extractive_summaries(valid, ["partition", "offset"], keep=["channel"])
            replies = summaries.select("partition", "offset", F.col("channel").alias("key"),
                                       F.col("summary").alias("value"), F.lit("ok").alias("status"))
        else:
            keyed = valid.withColumn("call_key", F.concat_ws(":", F.col("partition").cast("string"),
                                                             F.col("offset").cast("string")))
            keep = ["partition", "offset", "channel"]
            done = sm.summarize_with_fallback(sm.prompts_of(keyed, "call_key", keep), "call_key", backend,
                                              budget=budget, keep=keep)
            replies = done.select("partition", "offset", F.col("channel").alias("key"),
                                  F.col("summary").alias("value"), "status")
        target = batch_path(f"{out}/replies", batch_id)
        replies.write.mode("overwrite").parquet(target)
        written = batch.sparkSession.read.parquet(target)
        sinks.publish_replies(written, reply_transport, reply_topic, batch_no=batch_id)
        sinks.write_rejects(decoded.filter(F.col("reason").isNotNull())
                            .select("partition", "offset", "reason"), f"{out}/rejects", batch_id)
        decoded.unpersist()

    return (stream_resume if resume else run_stream)(records, process, checkpoint, trigger)


def stream_deliver(records: DataFrame, directory: DataFrame, out_dir: str, checkpoint: str,
                   trigger: dict | None = None, resume: bool = False):
    """Route every reply record; delivered rows append to the outbox, the rest
    to rejects, each micro-batch in its own folder (idempotent by batch id).

    Positions are not stored: ``outbox_view`` numbers delivered rows by
    (partition, offset) across all batches, so they never depend on where a
    batch boundary fell.
    """
    out = out_dir.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        routed = rp.route_replies(batch, directory).persist()
        routed.write.mode("overwrite").parquet(batch_path(f"{out}/routed", batch_id))
        sinks.deliver_replies(routed.filter(F.col("outcome") == "delivered"), f"{out}/outbox", batch_id)
        sinks.write_rejects(routed.filter(F.col("outcome") != "delivered")
                            .select("partition", "offset", "outcome"), f"{out}/rejects", batch_id)
        routed.unpersist()

    return (stream_resume if resume else run_stream)(records, process, checkpoint, trigger)


def outbox_view(spark, out_dir: str) -> DataFrame:
    """Every routed record with its outbox position, across all batches."""
    routed = spark.read.parquet(f"{out_dir.rstrip('/')}/routed")
    return rp.number_outbox(routed.select("partition", "offset", "channel", "text", "outcome"))
