"""Jobs over the usage store (``usage_docs``).

Weekly jobs take ``as_of``; when it is not given they report the week of the
newest ingest date in the store, which is what a live dashboard showing "this
week" displays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import usage as us
from ..session import new_run_dir
from ..sources import sinks
from ..sources.buckets import merge_into
from ..sources.tables import channel_directory, partition_values, scan_usage_store, table_path, usage_docs
from ..sources.topics import Transport, file_transport, read_topic

COUNT_COLUMNS = ["request_id", "channel", "author", "ingested_at", "ingest_date"]


def newest_day(spark: SparkSession, folder: str) -> dt.date:
    """The newest ingest date of the usage store, from its partition folders, or from its rows if it has none."""
    days = partition_values(spark, table_path(folder, "usage_docs"), "ingest_date")
    return dt.date.fromisoformat(days[-1]) if days else us.latest_ingest_date(usage_docs(spark, folder))


def _week(spark: SparkSession, folder: str, as_of, week_start: str = "sunday", tz: str = "UTC") -> DataFrame:
    usage = usage_docs(spark, folder).select(*COUNT_COLUMNS)
    as_of = as_of if as_of is not None else newest_day(spark, folder)
    return us.filter_time_range(usage, as_of, week_start, tz)


def usage_week_filter(spark: SparkSession, folder: str, as_of=None, week_start: str = "sunday",
                      tz: str = "UTC") -> DataFrame:
    """The usage documents of one calendar week."""
    return _week(spark, folder, as_of, week_start, tz).select("request_id", "channel", "author", "ingested_at")


def usage_total(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return us.usage_count(_week(spark, folder, as_of))


def usage_by_day(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return us.usage_by_day(_week(spark, folder, as_of))


def top_channels(spark: SparkSession, folder: str, as_of=None, k: int = 5) -> DataFrame:
    return us.top_channels(_week(spark, folder, as_of), k)


def top_requesters(spark: SparkSession, folder: str, as_of=None, k: int = 5) -> DataFrame:
    return us.top_authors(_week(spark, folder, as_of), k)


def weekly_usage_dashboard(spark: SparkSession, folder: str, as_of=None, k: int = 5) -> DataFrame:
    """The four dashboard panels for one week: (panel, rank, key, n)."""
    usage = usage_docs(spark, folder).select(*COUNT_COLUMNS)
    as_of = as_of if as_of is not None else newest_day(spark, folder)
    return us.usage_dashboard(usage, as_of, k, workdir=new_run_dir(spark, "weekly-dashboard"))


def weekly_dashboard_backfill(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The four panels for every week in the store: (week, panel, rank, key, n)."""
    return us.dashboard_by_week(usage_docs(spark, folder).select(*COUNT_COLUMNS), k,
                                workdir=new_run_dir(spark, "dashboard-backfill"))


def dashboard_across_stores(spark: SparkSession, stores: str, tz: str = "UTC", k: int = 5) -> DataFrame:
    """The four panels for every week over all usage stores whose path matches ``stores``, on calendar days in ``tz``."""
    return us.dashboard_by_week(scan_usage_store(spark, stores).select(*COUNT_COLUMNS), k, tz=tz,
                                workdir=new_run_dir(spark, "dashboard-stores"))


def daily_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    return us.daily_request_counts(usage_docs(spark, folder))


def channel_week_counts(spark: SparkSession, folder: str) -> DataFrame:
    return us.channel_week_counts(usage_docs(spark, folder))


def ingest_lag(spark: SparkSession, folder: str, late_after_seconds: int = 3600) -> DataFrame:
    return us.ingest_lag(usage_docs(spark, folder), late_after_seconds)


def request_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    return us.request_size_stats(usage_docs(spark, folder))


def approx_request_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return us.approx_request_size_quantiles(usage_docs(spark, folder))


def approx_daily_requesters(spark: SparkSession, folder: str) -> DataFrame:
    return us.approx_daily_requesters(usage_docs(spark, folder))


def reingested_requests(spark: SparkSession, folder: str) -> DataFrame:
    return us.reingested_requests(usage_docs(spark, folder))


def top_chat_participants(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return us.top_chat_participants(usage_docs(spark, folder), k)


def guild_usage(spark: SparkSession, folder: str) -> DataFrame:
    return us.guild_usage(usage_docs(spark, folder), channel_directory(spark, folder))


def top_channels_named(spark: SparkSession, folder: str, as_of=None, k: int = 5) -> DataFrame:
    top = us.top_channels(_week(spark, folder, as_of), k)
    return us.top_channels_named(top, channel_directory(spark, folder))


def usage_store_dedup(spark: SparkSession, folder: str, store_path: str | None = None,
                      batch_id: str = "") -> DataFrame:
    """Merge usage documents into a clean store: the earliest document of each request, and its copies.

    The store keeps with every request how many copies each batch brought, so
    merging a batch again, also after a failure, changes nothing.  Documents
    without a batch id are the whole export so far: only what it has more
    of counts.
    """
    stored = merge_into(store_path or new_run_dir(spark, "clean-usage"),
                        us.dedupe_usage(usage_docs(spark, folder), batch_id), "request_id", us.merge_documents)
    return stored.select("request_id", "channel", "author", "ingested_at", "ingest_date", "raw",
                         us.total_copies().alias("copies"))


def erase_person(spark: SparkSession, folder: str, persons: list[str] | None = None,
                 store_path: str | None = None) -> DataFrame:
    """Write a usage store that holds nothing of the people who asked to be erased.

    The cleaned store is a new one at ``store_path`` (a fresh folder when not
    given), so none of its files ever held the erased data; switch readers to
    it and drop the old store.  Without ``persons`` the most frequent requester
    is erased.
    """
    path = store_path or new_run_dir(spark, "erased-usage")
    docs = usage_docs(spark, folder)
    if persons is None:
        persons = [row["author"] for row in us.top_authors(docs, 1).collect()]
    us.erase_people(docs, persons).write.mode("errorifexists").partitionBy("ingest_date").parquet(path)
    return scan_usage_store(spark, path).select("request_id", "channel", "author", "chat", "ingested_at", "raw")


def replay_usage_to_topic(spark: SparkSession, folder: str, transport: Transport | None = None,
                          topic: str = "chat-log") -> DataFrame:
    """Republish every stored usage document to the request topic as JSON, no key.

    Returns the (key, value) records as read back from the topic.
    """
    transport = transport or file_transport(new_run_dir(spark, "replay-topics"))
    sinks.publish_requests(usage_docs(spark, folder), transport, topic)
    return read_topic(spark, transport, topic).select("key", "value")


def requests_by_channel_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly requests by channel kind and archived state."""
    return us.requests_by_channel_kind(usage_docs(spark, folder), channel_directory(spark, folder))
