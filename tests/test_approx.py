"""Approximate reports stay within their allowed error of exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from chatdigest.operators.history import unique_messages
from chatdigest.operators.usage import request_size
from chatdigest.plans import history as hist_jobs
from chatdigest.plans import usage as usage_jobs
from chatdigest.sources.tables import scan_messages, usage_docs

from .conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return f"{data_dir()}/{request.param}"


def test_channel_authors_within_5_percent(spark, folder):
    exact = {r["channel"]: (r["a"], r["m"]) for r in scan_messages(spark, folder).groupBy("channel").agg(
        F.countDistinct("author").alias("a"), F.countDistinct("message_id").alias("m")).collect()}
    for r in hist_jobs.approx_channel_authors(spark, folder).collect():
        authors, msgs = exact[r["channel"]]
        assert abs(r["authors"] - authors) <= 0.05 * authors
        assert r["messages"] == msgs


def test_daily_requesters_within_5_percent(spark, folder):
    exact = {r["day"]: (r["a"], r["n"]) for r in usage_docs(spark, folder).groupBy(F.to_date("ingested_at").alias("day"))
             .agg(F.countDistinct("author").alias("a"), F.count(F.lit(1)).alias("n")).collect()}
    for r in usage_jobs.approx_daily_requesters(spark, folder).collect():
        authors, n = exact[r["day"]]
        assert abs(r["requesters"] - authors) <= 0.05 * authors
        assert r["requests"] == n


def test_size_quantiles_rank_within_bounds(spark, folder):
    sizes = {}
    for r in usage_docs(spark, folder).filter(F.col("channel").isNotNull()).select(
            "channel", request_size().alias("s")).collect():
        sizes.setdefault(r["channel"], []).append(r["s"])
    for r in usage_jobs.approx_request_size_quantiles(spark, folder).collect():
        values = sorted(sizes[r["channel"]])
        n = len(values)
        assert r["requests"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_heavy_channels_bounds(spark, folder):
    counts = {r["channel"]: r["n"] for r in unique_messages(scan_messages(spark, folder), ("channel",))
              .groupBy("channel").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = {r["channel"]: r["messages"] for r in hist_jobs.approx_heavy_channels(spark, folder, 0.01).collect()}
    for channel, n in counts.items():
        if n > 0.01 * total:
            assert channel in got
        if n <= 0.009 * total:
            assert channel not in got
    for channel, est in got.items():
        assert counts[channel] - 0.001 * total <= est <= counts[channel]
