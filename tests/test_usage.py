"""Weekly dashboard panels, their edges and their consistency."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chatdigest.operators import usage as us
from chatdigest.plans import usage as usage_jobs

from .conftest import data_dir
from .helpers import ts


def docs(spark, rows):
    """Usage documents (channel, author, ingested_at); made-up ids for the test."""
    return (spark.createDataFrame(rows, "channel string, author string, ingested_at timestamp")
            .withColumn("ingest_date", F.to_date("ingested_at"))
            .withColumn("request_id", F.concat_ws(":", "channel", F.monotonically_increasing_id().cast("string"))))


def test_week_bounds_sunday_and_monday():
    start, end = us.week_bounds(dt.date(2024, 1, 17))
    assert (start.date(), end.date()) == (dt.date(2024, 1, 14), dt.date(2024, 1, 21))
    start, _ = us.week_bounds(dt.date(2024, 1, 14))
    assert start.date() == dt.date(2024, 1, 14)
    start, _ = us.week_bounds(dt.date(2024, 1, 17), "monday")
    assert start.date() == dt.date(2024, 1, 15)


def test_filter_keeps_start_drops_end(spark):
    rows = [("c", "a", ts("2024-01-14 00:00:00")), ("c", "a", ts("2024-01-20 23:59:59.999999")),
            ("c", "a", ts("2024-01-21 00:00:00")), ("c", "a", ts("2024-01-13 23:59:59"))]
    week = us.filter_time_range(docs(spark, rows), "2024-01-17")
    assert sorted(r["ingested_at"] for r in week.collect()) == [ts("2024-01-14 00:00:00"), ts("2024-01-20 23:59:59.999999")]


def test_panels_small(spark):
    rows = ([("c1", "ann", ts("2024-01-15 10:00:00"))] * 3 + [("c2", "bob", ts("2024-01-15 11:00:00"))] * 2
            + [(None, "bob", ts("2024-01-16 11:00:00")), ("c3", None, ts("2024-01-18 09:00:00"))])
    d = us.usage_dashboard(docs(spark, rows), "2024-01-17")
    got = sorted((r["panel"], r["rank"], r["key"], r["n"]) for r in d.collect())
    assert got == sorted([
        ("total", 1, None, 7),
        ("day", 1, "2024-01-15", 5), ("day", 2, "2024-01-16", 1), ("day", 3, "2024-01-18", 1),
        ("channel", 1, "c1", 3), ("channel", 2, "c2", 2), ("channel", 3, "c3", 1),
        ("author", 1, "ann", 3), ("author", 2, "bob", 3)])


def test_other_bucket_and_ties(spark):
    rows = []
    for i, count in enumerate([5, 4, 4, 3, 3, 3, 2, 1]):
        rows += [(f"c{i}", f"u{i}", ts("2024-01-15 10:00:00"))] * count
    week = docs(spark, rows)
    top = us.top_channels(week, 5).collect()
    assert [(r["rank"], r["channel"], r["requests"], r["is_other"]) for r in sorted(top, key=lambda r: r["rank"])] == [
        (1, "c0", 5, False), (2, "c1", 4, False), (3, "c2", 4, False), (4, "c3", 3, False), (5, "c4", 3, False),
        (6, "Other", 6, True)]
    assert [r["author"] for r in sorted(us.top_authors(week, 5).collect(), key=lambda r: r["rank"])] == [
        "u0", "u1", "u2", "u3", "u4"]


def test_empty_week_has_total_zero(spark):
    rows = [("c", "a", ts("2024-02-15 10:00:00"))]
    d = us.usage_dashboard(docs(spark, rows), "2024-01-17").collect()
    assert [(r["panel"], r["rank"], r["key"], r["n"]) for r in d] == [("total", 1, None, 0)]


def test_backfill_weeks_match_single_week(spark):
    folder = f"{data_dir()}/sf0.01"
    backfill = usage_jobs.weekly_dashboard_backfill(spark, folder)
    week = dt.date(2024, 1, 14)
    expected = sorted(tuple(r) for r in usage_jobs.weekly_usage_dashboard(spark, folder, as_of=dt.date(2024, 1, 17))
                      .select("panel", "rank", "key", "n").collect())
    got = sorted(tuple(r) for r in backfill.filter(F.col("week") == F.lit(week)).select("panel", "rank", "key", "n").collect())
    assert got == expected


def test_panels_sum_to_total(spark):
    folder = f"{data_dir()}/sf0.01"
    rows = usage_jobs.weekly_dashboard_backfill(spark, folder).collect()
    for week in {r["week"] for r in rows}:
        total = [r["n"] for r in rows if r["week"] == week and r["panel"] == "total"][0]
        assert sum(r["n"] for r in rows if r["week"] == week and r["panel"] == "day") == total


@pytest.mark.parametrize("job", ["usage_total", "usage_by_day", "top_channels", "top_requesters"])
def test_fixed_week_jobs_run(spark, job):
    folder = f"{data_dir()}/sf0.01"
    assert getattr(usage_jobs, job)(spark, folder, as_of=dt.date(2024, 1, 17)).count() >= 1


def test_named_top_channels_keep_unlisted_and_other_nameless(spark):
    # Made-up usage and directory rows for the test.
    rows = ([("c1", "ann", ts("2024-01-15 10:00:00"))] * 3 + [("c9", "bob", ts("2024-01-15 11:00:00"))] * 2
            + [(f"x{i}", "cy", ts("2024-01-16 11:00:00")) for i in range(5)])
    directory = spark.createDataFrame([("c1", "general")], "channel string, name string")
    top = us.top_channels(docs(spark, rows), 5)
    got = sorted((r["rank"], r["channel"], r["name"], r["requests"], r["is_other"])
                 for r in us.top_channels_named(top, directory).collect())
    assert got == [(1, "c1", "general", 3, False), (2, "c9", None, 2, False), (3, "x0", None, 1, False),
                   (4, "x1", None, 1, False), (5, "x2", None, 1, False), (6, "Other", None, 2, True)]


def test_ingest_lag_and_sizes_with_missing_chats(spark):
    schema = ("ingest_date date, ingested_at timestamp, channel string, "
              "chat array<struct<author:string,content:string,date:timestamp>>")
    # Made-up usage documents: a measured one, a late one, and three without a lag.
    rows = [
        (dt.date(2024, 1, 2), ts("2024-01-02 10:00:30"), "c", [("a", "!summarize 1", ts("2024-01-02 10:00:00"))]),
        (dt.date(2024, 1, 2), ts("2024-01-02 12:00:00"), "c", [("a", "!summarize 2", ts("2024-01-02 10:00:00")), None]),
        (dt.date(2024, 1, 2), ts("2024-01-02 12:00:00"), "c", None),
        (dt.date(2024, 1, 2), ts("2024-01-02 12:00:00"), "d", []),
        (dt.date(2024, 1, 2), ts("2024-01-02 12:00:00"), None, [("a", "x", None)]),
    ]
    usage = spark.createDataFrame(rows, schema)
    lag = us.ingest_lag(usage).collect()[0]
    assert (lag["documents"], lag["measured"], lag["late"], lag["max_lag_seconds"]) == (5, 2, 1, 7200)
    sizes = {r["channel"]: (r["requests"], r["empty"], r["mean_size"], r["max_size"])
             for r in us.request_size_stats(usage).collect()}
    assert sizes == {"c": (3, 1, 1.0, 2), "d": (1, 1, 0.0, 0)}


def test_erased_people_leave_no_trace(spark):
    from chatdigest.operators.usage import erase_people
    # Made-up documents: ann#1 asks to be erased; the last one names her only in its raw line.
    schema = "author string, chat array<struct<author:string,content:string>>, raw string"
    docs = spark.createDataFrame([
        ("ann#1", [("bob#2", "hi")], "a"), ("bob#2", [("ann#1", "x"), None, ("bob#2", "y"), (None, "z")], "b"),
        ("bob#2", [("ann#1", "x")], None), (None, None, "c"), ("bob#2", [], "says ann#1"), ("ann#10", [], "d")], schema)
    want = [(None, [("bob#2", "hi")], None), ("bob#2", [None, ("bob#2", "y"), (None, "z")], None),
            ("bob#2", [], None), (None, None, "c"), ("bob#2", [], None), ("ann#10", [], "d")]
    once = erase_people(docs, ["ann#1"])

    def rows(df):
        return [(r["author"], r["chat"], r["raw"]) for r in df.collect()]

    assert rows(once) == want == rows(erase_people(once, ["ann#1"]))
    assert rows(erase_people(docs, [])) == rows(docs)
