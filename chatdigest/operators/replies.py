"""Reply records: decoding, routing to known channels and redelivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.wire import decode_utf8

OUTCOMES = ("bad_key", "bad_value", "unknown_channel", "delivered")


def decode_reply(records: DataFrame) -> DataFrame:
    """Add ``key_channel`` (the key as channel id text) and ``text``.

    A key is usable when it is 1 to 19 ASCII digits that fit a signed 64-bit
    integer; its channel text drops leading zeros.  The value must be UTF-8.
    """
    key_text = F.col("key").cast("string")
    key_num = F.when(key_text.rlike(r"^[0-9]{1,19}\z"), key_text.try_cast("bigint"))
    return records.select("*", key_num.cast("string").alias("key_channel"),
                          decode_utf8(F.col("value")).alias("text"))


def route_replies(records: DataFrame, directory: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every reply record with its outcome, channel, text and outbox position.

    Outcome, first that applies: bad_key, bad_value, unknown_channel, else
    delivered.  Delivered replies are numbered 1, 2, ... within their channel
    by (partition, offset).  The directory is joined on the channel id; Spark
    broadcasts it only when its measured size is under the broadcast
    threshold.  Columns in ``keep`` stay as they are.
    """
    decoded = decode_reply(records)
    known = directory.select(F.col("channel").alias("key_channel"), F.lit(True).alias("known"))
    joined = decoded.join(known, "key_channel", "left")
    outcome = (F.when(F.col("key_channel").isNull(), F.lit("bad_key"))
               .when(F.col("text").isNull(), F.lit("bad_value"))
               .when(F.col("known").isNull(), F.lit("unknown_channel"))
               .otherwise(F.lit("delivered")))
    routed = joined.withColumn("outcome", outcome)
    delivered = F.col("outcome") == "delivered"
    return routed.select(
        "partition", "offset", *keep,
        F.when(delivered, F.col("key_channel")).alias("channel"),
        F.when(delivered, F.col("text")).alias("text"),
        "outcome")


# Offsets per numbering bucket when positions are assigned (see number_outbox).
OUTBOX_BLOCK = 1 << 16


def number_outbox(routed: DataFrame) -> DataFrame:
    """Add ``position``: delivered rows numbered per channel by (partition, offset).

    Numbering goes by buckets of (partition, block of offsets) with
    cumulative bucket counts, so a busy channel is numbered by many tasks.
    """
    from .history import number_in_buckets

    delivered = (routed.filter(F.col("outcome") == "delivered")
                 .withColumn("_block", F.floor(F.col("offset") / F.lit(OUTBOX_BLOCK)).cast("long")))
    numbered = number_in_buckets(delivered, ["channel"], ["partition", "_block"], ["partition", "offset"],
                                 name="position").drop("_block")
    others = routed.filter(F.col("outcome") != "delivered").withColumn("position", F.lit(None).cast("long"))
    return numbered.unionByName(others)


def project_reply(summaries: DataFrame) -> DataFrame:
    """Reply records from summaries: the channel becomes the key, the summary the value."""
    return summaries.select(F.col("channel").alias("key"), F.col("summary").alias("value"))


def dedupe_replies(records: DataFrame) -> DataFrame:
    """One row per distinct (key, value) bytes: the earliest record and the copy count."""
    first = F.min(F.struct("partition", "offset")).alias("first")
    grouped = records.groupBy("key", "value").agg(first, F.count(F.lit(1)).alias("copies"))
    return grouped.select(
        F.col("first.partition").alias("partition"), F.col("first.offset").alias("offset"),
        decode_utf8(F.col("key")).alias("key"), decode_utf8(F.col("value")).alias("value"), "copies")


def unroutable_reply_channels(records: DataFrame, directory: DataFrame) -> DataFrame:
    """Channel ids that replies were keyed to but that the directory does not list.

    One row per such channel: replies, and the first and last publish time.
    Deleted or mistyped channels show up here before users notice missing
    summaries.
    """
    decoded = decode_reply(records).filter(F.col("key_channel").isNotNull())
    known = directory.select(F.col("channel").alias("key_channel"))
    return (decoded.join(known, "key_channel", "left_anti")
            .groupBy(F.col("key_channel").alias("channel"))
            .agg(F.count(F.lit(1)).alias("replies"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))
