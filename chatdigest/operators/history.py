"""Chat history: de-duplication, commands, latest messages and request assembly.

A channel's history is ordered newest first by (ts desc, message_id desc).
Exports repeat rows; rows that share a message_id are copies of one message,
so every operator here works on one row per message_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import commands as cmd

REJECT_TEXT = "Please enter a whole number."

# Messages are matched to requests in blocks of this many history positions,
# so a request for millions of messages expands to thousands of block keys
# rather than millions of rows before the join.
HISTORY_BLOCK = 4096


MESSAGE_COLUMNS = ("message_id", "channel", "author", "content", "ts")


def unique_messages(messages: DataFrame, columns=MESSAGE_COLUMNS) -> DataFrame:
    """One row per message_id, keeping ``columns``.

    Rows that share a message_id are copies, so de-duplicating on the kept
    columns is de-duplicating on message_id.  Distinct rows plan as a hash
    aggregate: partial aggregation drops copies inside every task, and the
    shuffle is hashed on whole rows, which spreads evenly even when one
    channel is hot.
    """
    cols = list(dict.fromkeys(["message_id", *columns]))
    return messages.select(*cols).distinct()


def latest_fetches(messages: DataFrame) -> DataFrame:
    """One row per message_id: the one fetched last."""
    latest = F.max(F.struct("fetched_at", "channel", "author", "content", "ts")).alias("row")
    return (messages.groupBy("message_id").agg(latest)
            .select("message_id", "row.channel", "row.author", "row.content", "row.ts", "row.fetched_at"))


def filter_commands(messages: DataFrame, command: str = cmd.DEFAULT_COMMAND) -> DataFrame:
    """Summary commands with their raw argument (null when none follows).

    The cheap prefix test runs first and is pushed into the Parquet scan; only
    command rows reach the de-duplication shuffle.
    """
    commands = messages.filter(cmd.command_filter(F.col("content"), command))
    return (unique_messages(commands)
            .select("message_id", "channel", "author", "ts",
                    cmd.command_argument(F.col("content"), command).alias("argument")))


def validate_count(commands: DataFrame, max_n: int | None = None) -> DataFrame:
    """Add valid, n (the requested count) and reason to commands.

    ``max_n`` optionally bounds a request; larger counts are rejected as
    ``too_large`` instead of building one very large chat.
    """
    arg = F.col("argument")
    return commands.select(
        "*",
        cmd.is_valid_count(arg, max_n).alias("valid"),
        cmd.message_count(arg, max_n).alias("n"),
        cmd.rejection_reason(arg, max_n).alias("reason"),
    )


def reject_invalid(validated: DataFrame, reject_text: str = REJECT_TEXT) -> DataFrame:
    """One reply per invalid command, asking its channel for a whole number."""
    return (validated.filter(~F.col("valid"))
            .select("channel", "message_id", F.lit(reject_text).alias("text")))


def newest_first():
    return [F.col("ts").desc(), F.col("message_id").desc()]


def last_n_messages(messages: DataFrame, n: int = 5) -> DataFrame:
    """The latest n messages of every channel, position 1 being the newest.

    A row_number filter with a constant bound plans as a group limit that
    keeps at most n rows per channel in every task before the shuffle, so a
    busy channel costs no more to shuffle than a quiet one.
    """
    w = Window.partitionBy("channel").orderBy(*newest_first())
    return (unique_messages(messages)
            .withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= n)
            .select("channel", "position", "message_id", "author", "content", "ts"))


def number_in_buckets(df: DataFrame, group: list[str], bucket: list[str], order: list[str],
                      counts: DataFrame | None = None, name: str = "seq") -> DataFrame:
    """Number rows 1, 2, ... within each ``group`` in ``order``, without one
    task ever sorting a whole group.

    ``bucket`` columns cut each group into consecutive ranges of that order
    (an hour, a block of offsets); rows are numbered inside their bucket and
    shifted by the number of rows in the group's earlier buckets.  ``counts``
    may supply (group, bucket, bucket_count) computed more cheaply elsewhere;
    otherwise they are counted from ``df``.  The small table of offsets is
    joined back on (group, bucket), which the numbered rows are already
    partitioned by.
    """
    inside = Window.partitionBy(*group, *bucket).orderBy(*order)
    numbered = df.withColumn("_in_bucket", F.row_number().over(inside))
    if counts is None:
        counts = df.groupBy(*group, *bucket).agg(F.count(F.lit(1)).alias("bucket_count"))
    earlier = Window.partitionBy(*group).orderBy(*bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.withColumn("_before", F.coalesce(F.sum("bucket_count").over(earlier), F.lit(0)))
               .select(*group, *bucket, "_before"))
    return (numbered.join(offsets, [*group, *bucket])
            .withColumn(name, (F.col("_before") + F.col("_in_bucket")).cast("long"))
            .drop("_in_bucket", "_before"))


def number_history(messages: DataFrame) -> DataFrame:
    """One row per message with ``seq``: 1 for the oldest message of its
    channel, counting up in (ts, message_id) order.

    Numbering goes by (channel, hour) buckets (see ``number_in_buckets``), so
    a hot channel, even a burst within one day, is spread over many tasks.
    Full rows are shuffled once, hashed on (channel, hour): removing copies
    and numbering both run on that partitioning.  Bucket sizes come from a
    distinct count over three narrow columns, so the second pass over the
    input reads no message text.
    """
    hour = F.date_trunc("hour", F.col("ts"))
    rows = messages.select(*MESSAGE_COLUMNS).withColumn("bucket", hour)
    unique = rows.repartition("channel", "bucket").distinct()
    counts = (messages.select("channel", hour.alias("bucket"), "message_id")
              .groupBy("channel", "bucket").agg(F.countDistinct("message_id").alias("bucket_count")))
    return number_in_buckets(unique, ["channel"], ["bucket"], ["ts", "message_id"], counts).drop("bucket")


def numbered_commands(numbered: DataFrame, command: str = cmd.DEFAULT_COMMAND,
                      max_n: int | None = None) -> DataFrame:
    """Commands of a numbered history, validated, with their history position."""
    commands = (numbered.filter(cmd.command_filter(F.col("content"), command))
                .withColumn("argument", cmd.command_argument(F.col("content"), command)))
    return validate_count(commands, max_n).withColumn("request_id", request_id())


def request_id():
    """Id of the request a command starts: its channel and message id."""
    return F.concat(F.col("channel"), F.lit(":"), F.col("message_id").cast("string"))


def request_pairs(numbered: DataFrame, commands: DataFrame, block: int = HISTORY_BLOCK) -> DataFrame:
    """(request, message) pairs: each valid command with its latest min(n, k) messages.

    A request with count n at history position hi holds positions
    max(1, hi - n + 1) to hi.  Requests are expanded to blocks of ``block``
    positions and equi-joined with messages on (channel, block), then
    filtered to their exact range.  The join never pairs every command with
    every message: a request meets at most two blocks of messages beyond its
    own, and no key holds more than ``block`` messages.
    """
    reqs = (commands.filter(F.col("valid") & (F.col("n") > 0))
            .select("request_id", "channel", F.col("author").alias("requester"), "n",
                    F.col("seq").alias("hi"))
            .withColumn("lo", F.greatest(F.lit(1).cast("long"), F.col("hi") - F.col("n") + 1)))
    blocks = reqs.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("lo") / block).cast("long"), F.floor(F.col("hi") / block).cast("long"))))
    msgs = numbered.withColumn("block", F.floor(F.col("seq") / block).cast("long"))
    joined = blocks.join(msgs, ["channel", "block"])
    return (joined.filter((F.col("seq") >= F.col("lo")) & (F.col("seq") <= F.col("hi")))
            .select("request_id", "channel", "requester", "n",
                    (F.col("hi") - F.col("seq") + 1).cast("int").alias("position"),
                    "message_id", "author", "content", "ts"))


def attach_history(messages: DataFrame, command: str = cmd.DEFAULT_COMMAND,
                   numbered: DataFrame | None = None) -> DataFrame:
    """Every valid command paired with the messages its request holds.

    Position 1 is the command itself, counting up toward older messages.
    ``numbered`` may pass an already computed ``number_history(messages)``;
    it is read twice (commands and messages), so callers running at scale
    should hand in a written copy.
    """
    numbered = numbered if numbered is not None else number_history(messages)
    commands = numbered_commands(numbered, command)
    return request_pairs(numbered, commands).select("request_id", "position", "message_id")


def nest_requests(pairs: DataFrame, oldest_first: bool = False) -> DataFrame:
    """Collect each request's messages into one chat array.

    The chat starts at the command and runs newest first, the order the chat
    service returns history in; ``oldest_first`` reverses it so transcripts
    read forward in time.
    """
    item = F.struct("position", "author", "content", F.col("ts").alias("date"))
    return (pairs.groupBy("request_id", "channel", "requester", "n")
            .agg(F.sort_array(F.collect_list(item), asc=not oldest_first).alias("items"))
            .select("request_id", "channel", F.col("requester").alias("author"), "n",
                    F.transform("items", lambda x: F.struct(
                        x["author"].alias("author"), x["content"].alias("content"),
                        x["date"].alias("date"))).alias("chat")))


def assemble(numbered: DataFrame, commands: DataFrame, oldest_first: bool = False) -> DataFrame:
    """Requests of the valid ones among ``commands``, with messages from the numbered history."""
    nested = nest_requests(request_pairs(numbered, commands), oldest_first)
    empty = (commands.filter(F.col("valid") & (F.col("n") == 0))
             .select("request_id", "channel", "author", "n",
                     F.array().cast("array<struct<author:string,content:string,date:timestamp>>").alias("chat")))
    return nested.unionByName(empty)


def build_requests(messages: DataFrame, command: str = cmd.DEFAULT_COMMAND,
                   numbered: DataFrame | None = None, oldest_first: bool = False,
                   max_n: int | None = None):
    """Requests for every valid command, and replies for the invalid ones.

    Returns (requests, rejections).  A request holds the latest min(n, k)
    messages of its channel, newest first and starting at the command, where
    k counts the command and every older message; n = 0 gives an empty chat.
    ``numbered`` is as in ``attach_history``; ``oldest_first`` as in
    ``nest_requests``; ``max_n`` as in ``validate_count``.
    """
    numbered = numbered if numbered is not None else number_history(messages)
    commands = numbered_commands(numbered, command, max_n)
    return assemble(numbered, commands, oldest_first), reject_invalid(commands)
