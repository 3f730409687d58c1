"""Invariants that hold for any input: partitions, splits and sums."""

import pytest
from pyspark.sql import functions as F

from chatdigest.operators import history as hist
from chatdigest.operators import requests as rq
from chatdigest.plans import history as hist_jobs
from chatdigest.plans import requests as req_jobs
from chatdigest.plans import usage as usage_jobs
from chatdigest.sources.tables import request_lines, scan_messages

from .conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return f"{data_dir()}/{request.param}"


def test_lines_accepted_plus_rejected_is_all(spark, folder):
    lines = request_lines(spark, folder)
    accepted = rq.parse_request_lines(lines).count()
    rejected = rq.request_line_rejects(lines).count()
    assert accepted + rejected == lines.count()


def test_records_split_into_usable_and_reasons(spark, folder):
    decoded = req_jobs.decode_request_records(spark, folder)
    total = spark.read.parquet(f"{folder}/request_records.parquet").count()
    assert decoded.count() == total
    assert decoded.filter(F.col("reason").isNull() != F.col("channel").isNotNull()).count() == 0


def test_commands_valid_plus_rejected(spark, folder):
    validated = hist_jobs.validate_commands(spark, folder)
    rejected = hist_jobs.rejection_replies(spark, folder).count()
    assert validated.filter("valid").count() + rejected == validated.count()


def test_requests_hold_min_n_available(spark, folder):
    rows = hist_jobs.command_activity_by_channel(spark, folder).collect()
    pairs = hist_jobs.attach_history(spark, folder).count()
    assert sum(r["delivered"] for r in rows) == pairs
    assert all(r["delivered"] <= r["requested"] for r in rows)


def test_results_do_not_depend_on_partitioning(spark, folder):
    messages = scan_messages(spark, folder)
    base = sorted(tuple(r) for r in hist.attach_history(messages).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        shuffled = sorted(tuple(r) for r in hist.attach_history(messages.repartition(7)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert shuffled == base


def test_channel_panel_sums_to_documents_with_channel(spark, folder):
    import datetime as dt
    top = usage_jobs.top_channels(spark, folder, as_of=dt.date(2024, 1, 17)).collect()
    week = usage_jobs.usage_week_filter(spark, folder, as_of=dt.date(2024, 1, 17))
    assert sum(r["requests"] for r in top) == week.filter(F.col("channel").isNotNull()).count()
    days = usage_jobs.usage_by_day(spark, folder, as_of=dt.date(2024, 1, 17)).collect()
    assert sum(r["requests"] for r in days) == usage_jobs.usage_total(spark, folder, as_of=dt.date(2024, 1, 17)).first()[0]
