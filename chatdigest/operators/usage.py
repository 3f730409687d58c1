"""Usage analytics over the usage store: the weekly dashboard and its panels,
trends across weeks, ingest health and request sizes.

Weeks start at 00:00 of the week-start day (Sunday by default) in the given
time zone (UTC by default) and are half open.  Every week filter compares the
bare ``ingested_at`` column with literal bounds, so it reaches the Parquet
scan, and adds matching bounds on ``ingest_date``, which prunes the store's
date partitions.  Counting never reads ``chat`` or ``raw``.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def week_bounds(as_of: dt.date, week_start: str = "sunday", tz: str = "UTC"):
    """(start, end) instants of the week holding ``as_of``, as UTC datetimes."""
    first = WEEKDAYS.index(week_start.lower())
    start_day = as_of - dt.timedelta(days=(as_of.weekday() - first) % 7)
    zone = ZoneInfo(tz)
    start = dt.datetime.combine(start_day, dt.time(), zone)
    end = dt.datetime.combine(start_day + dt.timedelta(days=7), dt.time(), zone)
    utc = dt.timezone.utc
    return start.astimezone(utc), end.astimezone(utc)


def latest_ingest_date(usage: DataFrame) -> dt.date:
    """The newest ingest date in the store: the dashboard's "now" when none is given (today for an empty store)."""
    return usage.agg(F.max("ingest_date")).first()[0] or dt.datetime.now(dt.timezone.utc).date()


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def filter_time_range(usage: DataFrame, as_of, week_start: str = "sunday", tz: str = "UTC") -> DataFrame:
    """Documents ingested in the week holding ``as_of`` (start kept, end excluded)."""
    start, end = week_bounds(as_date(as_of), week_start, tz)
    lo, hi = F.lit(start), F.lit(end)  # zoned, so that the machine's own time zone plays no part
    last_day = (end - dt.timedelta(microseconds=1)).date()
    return usage.filter(
        (F.col("ingest_date") >= F.lit(start.date())) & (F.col("ingest_date") <= F.lit(last_day))
        & (F.col("ingested_at") >= lo) & (F.col("ingested_at") < hi))


def usage_count(week: DataFrame) -> DataFrame:
    """One row: the number of documents (0 for none)."""
    return week.agg(F.count(F.lit(1)).alias("requests"))


def day_in_zone(tz: str = "UTC"):
    """The calendar day of ingested_at in a time zone (the session runs in UTC)."""
    return F.to_date(F.from_utc_timestamp("ingested_at", tz) if tz != "UTC" else "ingested_at")


def usage_by_day(week: DataFrame, tz: str = "UTC") -> DataFrame:
    """Documents per day of ingested_at in ``tz``; days without documents have no row."""
    return week.groupBy(day_in_zone(tz).alias("day")).agg(F.count(F.lit(1)).alias("requests"))


def _top_k(counts: DataFrame, key: str, k: int) -> DataFrame:
    """The k largest counts, ranked 1..k by count desc then key ascending.

    Planned as a take-ordered over per-task top-k lists; the ranking window
    then sees only those k rows.
    """
    top = counts.orderBy(F.col("requests").desc(), F.col(key)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("requests").desc(), F.col(key)))
    return top.withColumn("rank", rank.cast("int"))


def top_channels(week: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest channels, then an ``Other`` row holding the rest when above 0."""
    counts = (week.filter(F.col("channel").isNotNull())
              .groupBy("channel").agg(F.count(F.lit(1)).alias("requests")))
    top = _top_k(counts, "channel", k)
    rest = (counts.join(F.broadcast(top.select("channel")), "channel", "left_anti")
            .agg(F.sum("requests").alias("requests"))
            .filter(F.col("requests") > 0)
            .select(F.lit(k + 1).alias("rank"), F.lit("Other").alias("channel"), "requests",
                    F.lit(True).alias("is_other")))
    return (top.select("rank", "channel", "requests", F.lit(False).alias("is_other"))
            .unionByName(rest))


def top_authors(week: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent requesters; no Other row."""
    counts = (week.filter(F.col("author").isNotNull())
              .groupBy("author").agg(F.count(F.lit(1)).alias("requests")))
    return _top_k(counts, "author", k).select("rank", "author", "requests")


def dashboard_by_week(usage: DataFrame, k: int = 5, week_start: str = "sunday",
                      workdir: str | None = None, tz: str = "UTC") -> DataFrame:
    """The four panels for every week with documents: (week, panel, rank, key, n).

    One aggregation with grouping sets computes the day, channel and author
    counts of every week; totals and Other rows are derived from those counts
    rather than from another pass over the store.  The panels read the counts
    several times, so with a ``workdir`` the counts (one row per week and key,
    far smaller than the store) are written there once and the store is
    scanned once; without it Spark evaluates each panel's share separately.
    """
    first = WEEKDAYS.index(week_start.lower())
    # Spark's dayofweek is 1 for Sunday; WEEKDAYS index 6 is Sunday.
    spark_dow_of_first = (first + 1) % 7 + 1
    day = day_in_zone(tz)
    week = F.date_sub(day, F.pmod(F.dayofweek(day) - F.lit(spark_dow_of_first), F.lit(7)))
    base = usage.select(week.alias("week"), F.date_format(day, "yyyy-MM-dd").alias("day"),
                        "channel", "author")
    counts = (base.groupingSets([["week", "day"], ["week", "channel"], ["week", "author"]],
                                "week", "day", "channel", "author")
              .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")))
    # grouping_id bits (week, day, channel, author): 1 marks a column rolled up.
    panel = (F.when(F.col("gid") == 3, F.lit("day"))
             .when(F.col("gid") == 5, F.lit("channel"))
             .when(F.col("gid") == 6, F.lit("author")))
    key = (F.when(F.col("gid") == 3, F.col("day"))
           .when(F.col("gid") == 5, F.col("channel"))
           .otherwise(F.col("author")))
    rows = (counts.select("week", panel.alias("panel"), key.alias("key"), "n")
            .filter(F.col("key").isNotNull()))
    if workdir is not None:
        rows.write.mode("overwrite").parquet(workdir)
        rows = rows.sparkSession.read.parquet(workdir)
    days = rows.filter(F.col("panel") == "day").withColumn("rank", F.row_number().over(
        Window.partitionBy("week").orderBy("key")).cast("int"))
    # Ranking with a plain rank bound lets Spark keep k rows per (week, panel)
    # in every task before the shuffle.
    tops = (rows.filter(F.col("panel") != "day")
            .withColumn("rank", F.row_number().over(
                Window.partitionBy("week", "panel").orderBy(F.col("n").desc(), F.col("key"))).cast("int"))
            .filter(F.col("rank") <= k))
    totals = (days.groupBy("week").agg(F.sum("n").alias("n"))
              .select("week", F.lit("total").alias("panel"), F.lit(1).alias("rank"),
                      F.lit(None).cast("string").alias("key"), "n"))
    channel_total = rows.filter(F.col("panel") == "channel").groupBy("week").agg(F.sum("n").alias("all_n"))
    channel_top = tops.filter(F.col("panel") == "channel").groupBy("week").agg(F.sum("n").alias("top_n"))
    other = (channel_total.join(channel_top, "week")
             .select("week", F.lit("channel").alias("panel"), F.lit(k + 1).alias("rank"),
                     F.lit("Other").alias("key"), (F.col("all_n") - F.col("top_n")).alias("n"))
             .filter(F.col("n") > 0))
    cols = ["week", "panel", "rank", "key", "n"]
    return totals.unionByName(days.select(*cols)).unionByName(tops.select(*cols)).unionByName(other)


def usage_dashboard(usage: DataFrame, as_of, k: int = 5, week_start: str = "sunday",
                    tz: str = "UTC", workdir: str | None = None) -> DataFrame:
    """The four panels of one week: (panel, rank, key, n).

    ``total`` (rank 1, key null; 0 for an empty week), ``day`` (key
    yyyy-MM-dd), ``channel`` (top k, then Other) and ``author`` (top k).
    """
    week = filter_time_range(usage.select("ingested_at", "ingest_date", "channel", "author"),
                             as_of, week_start, tz)
    panels = dashboard_by_week(week, k, week_start, workdir, tz).drop("week")
    spark = usage.sparkSession
    zero = spark.createDataFrame([("total", 1, None, 0)], "panel string, rank int, key string, n bigint")
    missing_total = zero.join(panels.filter(F.col("panel") == "total").select("panel"), "panel", "left_anti")
    return panels.unionByName(missing_total)


def daily_request_counts(usage: DataFrame) -> DataFrame:
    """Per UTC day: documents, distinct channels and distinct requesters."""
    return (usage.groupBy(F.to_date("ingested_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.countDistinct("channel").alias("channels"),
                 F.countDistinct("author").alias("requesters")))


def sunday_week(ts_col: str = "ingested_at"):
    day = F.to_date(ts_col)
    return F.date_sub(day, F.dayofweek(day) - 1)


def channel_week_counts(usage: DataFrame) -> DataFrame:
    """Per channel and Sunday-starting week: documents and distinct requesters."""
    return (usage.filter(F.col("channel").isNotNull())
            .groupBy("channel", sunday_week().alias("week"))
            .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("author").alias("requesters")))


def ingest_lag(usage: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per ingest day: documents, those with a measurable lag from the command
    (its chat's first date) to ingestion, late ones and the largest lag."""
    first_date = F.try_element_at("chat", F.lit(1))["date"]
    lag = F.floor((F.unix_micros("ingested_at") - F.unix_micros(first_date)) / F.lit(1_000_000)).cast("long")
    return (usage.select("ingest_date", lag.alias("lag"))
            .groupBy("ingest_date").agg(
                F.count(F.lit(1)).alias("documents"),
                F.count("lag").alias("measured"),
                F.count(F.when(F.col("lag") > F.lit(late_after_seconds), 1)).alias("late"),
                F.max("lag").alias("max_lag_seconds")))


def request_size(chat_col: str = "chat"):
    """Number of chat elements, null elements counted; a null chat counts 0."""
    return F.when(F.col(chat_col).isNull(), F.lit(0)).otherwise(F.size(chat_col))


def request_size_stats(usage: DataFrame) -> DataFrame:
    """Per channel: requests, empty ones, mean and largest size."""
    return (usage.filter(F.col("channel").isNotNull())
            .select("channel", request_size().alias("size"))
            .groupBy("channel").agg(
                F.count(F.lit(1)).alias("requests"),
                F.count(F.when(F.col("size") == 0, 1)).alias("empty"),
                F.avg("size").cast("double").alias("mean_size"),
                F.max("size").alias("max_size")))


def approx_request_size_quantiles(usage: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per channel: exact request count and approximate p50, p90 and p99 size."""
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (usage.filter(F.col("channel").isNotNull())
            .select("channel", request_size().alias("size"))
            .groupBy("channel").agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
            .select("channel", "requests", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def approx_daily_requesters(usage: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: estimated distinct requesters (HyperLogLog++) and exact documents."""
    return (usage.groupBy(F.to_date("ingested_at").alias("day"))
            .agg(F.approx_count_distinct("author", rsd).alias("requesters"),
                 F.count(F.lit(1)).alias("requests")))


def reingested_requests(usage: DataFrame) -> DataFrame:
    """Requests stored more than once, with first and last ingestion and
    whether every copy holds the same raw line."""
    return (usage.filter(F.col("request_id").isNotNull())
            .groupBy("request_id").agg(
                F.count(F.lit(1)).alias("copies"),
                F.min("ingested_at").alias("first_ingested"),
                F.max("ingested_at").alias("last_ingested"),
                (F.min("raw") == F.max("raw")).alias("same_raw"))
            .filter(F.col("copies") >= 2))


def erase_people(usage: DataFrame, people: list[str]) -> DataFrame:
    """Usage documents without the given author names.

    The requester becomes null, messages by these people leave the chat, and a
    raw line goes when its document changed or when it holds one of the names.
    Every document stays; erasing the same people again changes nothing.
    """
    names = F.array(*[F.lit(name) for name in people]).cast("array<string>")

    def erased(author):
        return F.coalesce(F.array_contains(names, author), F.lit(False))

    chat = F.filter("chat", lambda m: ~erased(m["author"]))
    changed = (erased(F.col("author")) | F.coalesce(F.size(chat) != F.size("chat"), F.lit(False))
               | F.coalesce(F.exists(names, lambda name: F.contains("raw", name)), F.lit(False)))
    return usage.withColumns({"raw": F.when(~changed, F.col("raw")), "chat": chat,
                              "author": F.when(~erased(F.col("author")), F.col("author"))})


def dedupe_usage(usage: DataFrame, batch_id: str = "") -> DataFrame:
    """One document per request_id: the earliest ingested, with the number of its copies by batch."""
    return (usage.filter(F.col("request_id").isNotNull())
            .groupBy("request_id").agg(earliest_document().alias("first"), F.count(F.lit(1)).alias("n"))
            .select("request_id", "first.channel", "first.author", "first.ingested_at", "first.ingest_date",
                    "first.raw", F.create_map(F.lit(batch_id), "n").alias("copies")))


def merge_documents(docs: DataFrame) -> DataFrame:
    """One document per request_id again, of rows from several batches."""
    def both(a, b):
        return F.map_zip_with(a, b, lambda _, x, y: F.greatest(x, y))

    none = F.create_map().cast("map<string,bigint>")
    return (docs.groupBy("request_id")
            .agg(earliest_document().alias("first"), F.reduce(F.collect_list("copies"), none, both).alias("copies"))
            .select("request_id", "first.channel", "first.author", "first.ingested_at", "first.ingest_date",
                    "first.raw", "copies"))


def total_copies():
    """Copies over all batches; those under an empty id were counted over the whole export."""
    batches = F.map_values(F.map_filter("copies", lambda batch, _: batch != ""))
    return F.greatest(F.reduce(batches, F.lit(0).cast("bigint"), lambda a, b: a + b), F.try_element_at("copies", F.lit("")))


def earliest_document():
    """Aggregate picking a request's earliest-ingested document.

    Of copies ingested at the same instant, one with a channel goes before one
    without, then one with an author; the other columns settle what is still tied.
    """
    return F.min(F.struct(
        "ingested_at", F.col("channel").isNull().alias("no_channel"), F.col("author").isNull().alias("no_author"),
        "channel", "author", "raw", "ingest_date"))


def top_chat_participants(usage: DataFrame, k: int = 10) -> DataFrame:
    """The k authors with the most messages inside requests' chats."""
    counts = (usage.select(F.explode("chat").alias("m"))
              .filter(F.col("m").isNotNull() & F.col("m.author").isNotNull())
              .groupBy(F.col("m.author").alias("author")).agg(F.count(F.lit(1)).alias("requests")))
    return _top_k(counts, "author", k).select("rank", "author", F.col("requests").alias("messages"))


def guild_usage(usage: DataFrame, directory: DataFrame) -> DataFrame:
    """Requests and distinct channels per guild and UTC day.

    The directory side of the join is left to Spark: it is broadcast when its
    measured size is under the broadcast threshold and shuffled otherwise.
    """
    docs = usage.filter(F.col("channel").isNotNull()).select("channel", F.to_date("ingested_at").alias("day"))
    return (docs.join(directory.select("channel", "guild_id"), "channel")
            .groupBy("guild_id", "day")
            .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("channel").alias("channels")))


def top_channels_named(top: DataFrame, directory: DataFrame) -> DataFrame:
    """Top channel rows with their directory names (null for Other and unlisted)."""
    names = directory.select("channel", "name")
    return (top.join(names, (top["channel"] == names["channel"]) & ~top["is_other"], "left")
            .select("rank", top["channel"], "name", "requests", "is_other"))


def requests_by_channel_kind(usage: DataFrame, directory: DataFrame) -> DataFrame:
    """Weekly requests by the directory kind of their channel and whether the
    channel was already archived when the request was ingested.

    Documents without a channel are left out; channels missing from the
    directory count under kind ``unlisted``.
    """
    docs = usage.filter(F.col("channel").isNotNull()).select("channel", "ingested_at")
    kinds = directory.select("channel", "kind", "archived_at")
    joined = docs.join(kinds, "channel", "left")
    archived = F.coalesce(F.col("archived_at") <= F.col("ingested_at"), F.lit(False))
    return (joined.groupBy(sunday_week().alias("week"), F.coalesce("kind", F.lit("unlisted")).alias("kind"),
                           archived.alias("archived"))
            .agg(F.count(F.lit(1)).alias("requests")))
