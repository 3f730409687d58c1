"""Summary requests assembled straight from a message stream.

The stream keeps the newest messages of every channel as a bounded buffer.  A
command is answered from the buffer when that holds all the messages it asks
for, and from the stored history of the stream otherwise, so no request is cut
short.  Each command is answered once, however often it is fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import commands as cmd
from ..operators import history as hist
from .runner import batch_path, earlier_batches, run_stream

MESSAGES = "message_id bigint, channel string, author string, content string, ts timestamp"


def assemble_requests(messages: DataFrame, out_dir: str, checkpoint: str, max_buffer: int = 1000,
                      command: str = cmd.DEFAULT_COMMAND, trigger: dict | None = None):
    """Write a request for every valid command of a message stream.

    Below ``out_dir`` every micro-batch has its own folders, which a retry
    replaces: ``requests``, ``history`` (all messages so far) and ``buffer`` (the
    newest ``max_buffer`` messages of each channel).  A request holds what had
    arrived by its own batch; later messages are not added to it.
    """
    out = out_dir.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = hist.unique_messages(batch).persist()
        fresh.write.mode("overwrite").parquet(batch_path(f"{out}/history", batch_id))
        answered = earlier_batches(spark, f"{out}/requests", schemas.ASSEMBLED_REQUEST, batch_id)
        new_ids = (hist.filter_commands(fresh, command).withColumn("request_id", hist.request_id())
                   .select("request_id").join(answered, "request_id", "left_anti")).persist()
        buffer = earlier_batches(spark, f"{out}/buffer", MESSAGES, batch_id, latest=True)
        # A full buffer may have lost older messages: what is older than its last entry is left to the history.
        floor = (buffer.groupBy("channel").agg(F.count(F.lit(1)).alias("held"), F.min(F.struct("ts", "message_id")).alias("first"))
                 .filter(F.col("held") >= max_buffer).select("channel", "first"))
        known = (buffer.unionByName(fresh).distinct().join(floor, "channel", "left")
                 .filter(F.col("first").isNull() | (F.struct("ts", "message_id") >= F.col("first"))))
        recent = hist.number_history(known.drop("first")).persist()
        asked = hist.numbered_commands(recent, command).join(new_ids, "request_id", "left_semi")
        whole = asked.join(floor, "channel", "left").filter(
            F.col("first").isNull() | (F.col("n") <= F.col("seq"))).drop("first")
        target = batch_path(f"{out}/requests", batch_id)
        hist.assemble(recent, whole).write.mode("overwrite").parquet(f"{target}/from=buffer")

        done = spark.read.schema(schemas.ASSEMBLED_REQUEST).parquet(f"{target}/from=buffer").select("request_id")
        stored = earlier_batches(spark, f"{out}/history", MESSAGES, batch_id + 1)
        valid = (hist.validate_count(hist.filter_commands(fresh, command)).filter("valid")
                 .withColumn("request_id", hist.request_id()).join(new_ids, "request_id", "left_semi")
                 .join(done, "request_id", "left_anti").select("request_id", "channel").persist())
        if not valid.isEmpty():
            past = hist.number_history(stored.join(valid.select("channel").distinct(), "channel", "left_semi")).persist()
            rest = hist.numbered_commands(past, command).join(valid.select("request_id"), "request_id", "left_semi")
            hist.assemble(past, rest).write.mode("overwrite").parquet(f"{target}/from=history")
            past.unpersist()
        hist.last_n_messages(recent, max_buffer).drop("position").write.mode("overwrite").parquet(
            batch_path(f"{out}/buffer", batch_id))
        for frame in (fresh, new_ids, recent, valid):
            frame.unpersist()

    return run_stream(messages, process, checkpoint, trigger)
