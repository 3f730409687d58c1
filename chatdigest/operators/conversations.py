"""What channels talk about: conversations, trending words and grounded summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import words
from ..session import materialize
from .completions import completion_outcomes
from .history import unique_messages
from .usage import sunday_week


def trending_words(messages: DataFrame, k: int = 5) -> DataFrame:
    """The k words of every channel and week that rose most against the week before."""
    counts = (unique_messages(messages, ("channel", "content", "ts"))
              .select("channel", sunday_week("ts").alias("week"), F.explode(words(F.col("content"))).alias("word"))
              .groupBy("channel", "week", "word").agg(F.count(F.lit(1)).alias("messages")))
    by_week = Window.partitionBy("channel", "word").orderBy("week")
    week_before = F.lag("week").over(by_week) == F.date_sub("week", 7)
    rising = (counts.withColumn("previous", F.when(week_before, F.lag("messages").over(by_week)).otherwise(F.lit(0)))
              .filter(F.col("messages") > F.col("previous")))
    order = Window.partitionBy("channel", "week").orderBy((F.col("messages") - F.col("previous")).desc(), "word")
    return (rising.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("channel", "week", "rank", "word", "messages", "previous"))


def split_conversations(messages: DataFrame, gap_seconds: int) -> DataFrame:
    """Every message once, with ``started_at``: when its conversation began.

    A message more than the gap after the one before it in its channel begins
    a conversation.  Messages are compared within a channel's day; what a day
    needs from earlier ones, their last message and last beginning, comes from
    a table with one row per channel and day, so no task holds a whole channel.
    """
    rows = unique_messages(messages).withColumn("day", F.to_date("ts"))
    earlier = Window.partitionBy("channel").orderBy("day")
    last = (rows.groupBy("channel", "day").agg(F.max("ts").alias("last"))
            .withColumn("last", F.lag("last").over(earlier)))
    in_day = Window.partitionBy("channel", "day").orderBy("ts", "message_id")
    before = F.coalesce(F.lag("ts").over(in_day), F.col("last"))
    pause = F.unix_micros("ts") - F.unix_micros(before)
    begun = (rows.join(last, ["channel", "day"])
             .withColumn("begins", F.when(before.isNull() | (pause > gap_seconds * 1_000_000), F.col("ts"))))
    carried = (begun.groupBy("channel", "day").agg(F.max("begins").alias("carried"))
               .withColumn("carried", F.max("carried").over(earlier.rowsBetween(Window.unboundedPreceding, -1))))
    started = F.coalesce(F.max("begins").over(in_day.rowsBetween(Window.unboundedPreceding, 0)), F.col("carried"))
    return (begun.join(carried, ["channel", "day"]).withColumn("started_at", started)
            .select("channel", "started_at", "message_id", "author", "content", "ts"))


def conversation_digests(messages: DataFrame, workdir: str, gap_seconds: int = 6 * 3600, picks: int = 2) -> DataFrame:
    """One row per conversation: its span, messages, authors and extractive summary.

    Messages are scored as in ``summarize.extractive_summaries``, but stay rows
    of their own, because a conversation may be of any length.
    """
    keys = ["channel", "started_at"]
    rows = materialize(split_conversations(messages, gap_seconds), workdir)
    said = rows.select(*keys, "ts", "message_id", F.explode(words(F.col("content"))).alias("word"))
    weights = said.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("weight"))
    scores = (said.join(weights, [*keys, "word"]).groupBy(*keys, "ts", "message_id")
              .agg(F.expr("(1000 * sum(weight)) div count(*)").alias("score")))
    best = Window.partitionBy(*keys).orderBy(F.col("score").desc(), F.col("ts").desc(), F.col("message_id").desc())
    chosen = (scores.withColumn("pick", F.row_number().over(best)).filter(F.col("pick") <= picks)
              .select("message_id").join(rows, "message_id")
              .groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("ts", "message_id", "content"))).alias("chosen")))
    spans = rows.groupBy(*keys).agg(F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("messages"),
                                    F.countDistinct("author").alias("authors"))
    summary = F.array_join(F.transform("chosen", lambda m: m["content"]), "\n")
    return (spans.join(chosen, keys, "left")
            .select(*keys, "ended_at", "messages", "authors", F.coalesce(summary, F.lit("")).alias("summary")))


def summary_grounding(usage: DataFrame, responses: DataFrame) -> DataFrame:
    """How many words of each stored request's model summary occur in its chat."""
    stored = usage.filter(F.col("request_id").isNotNull())
    summaries = (completion_outcomes(responses).filter(F.col("status") == "ok")
                 .join(stored.select("request_id").distinct(), "request_id", "left_semi")
                 .select("request_id", words(F.col("summary")).alias("words")))
    # Words are made distinct per document before they are shuffled.
    chat_words = F.array_distinct(F.flatten(F.transform("chat", lambda m: words(m["content"]))))
    chats = stored.select("request_id", F.explode(chat_words).alias("word")).distinct()
    found = (summaries.select("request_id", F.explode("words").alias("word")).join(chats, ["request_id", "word"])
             .groupBy("request_id").agg(F.count(F.lit(1)).alias("found")))
    total, hits = F.size("words").cast("long"), F.coalesce("found", F.lit(0))
    return summaries.join(found, "request_id", "left").select(
        "request_id", total.alias("summary_words"), hits.alias("found_words"),
        F.when(total > 0, hits / total).alias("share"))
