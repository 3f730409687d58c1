"""The physical plans keep the shapes the jobs are designed around."""

import datetime as dt

from chatdigest.operators import history as hist
from chatdigest.operators import requests as rq
from chatdigest.plans import history as hist_jobs
from chatdigest.plans import usage as usage_jobs
from chatdigest.sources.tables import request_lines, scan_messages

from .conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def folder():
    return f"{data_dir()}/sf0.01"


def test_command_prefix_reaches_the_scan(spark):
    text = plan(hist_jobs.find_commands(spark, folder()))
    assert "StringStartsWith(content,!summarize)" in text


def test_week_filter_pushes_bounds_and_prunes_columns(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    text = plan(usage_jobs.usage_week_filter(spark, folder(), as_of=dt.date(2024, 1, 17)))
    assert "GreaterThanOrEqual(ingest_date,2024-01-14)" in text
    assert "LessThan(ingested_at,2024-01-21" in text
    scan = [line for line in text.splitlines() if "FileScan" in line or "Scan parquet" in line]
    assert scan and all("chat" not in line.split("ReadSchema")[-1] and "raw" not in line.split("ReadSchema")[-1]
                        for line in scan)


def test_latest_messages_limit_before_the_shuffle(spark):
    text = plan(hist.last_n_messages(scan_messages(spark, folder()), 5))
    assert "WindowGroupLimit" in text


def test_keywords_limit_before_the_shuffle(spark):
    assert "WindowGroupLimit" in plan(hist_jobs.channel_keywords(spark, folder()))


def test_dedup_is_a_hash_aggregate(spark):
    text = plan(hist.unique_messages(scan_messages(spark, folder())))
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_global_top_k_is_take_ordered(spark):
    text = plan(usage_jobs.top_requesters(spark, folder(), as_of=dt.date(2024, 1, 17)))
    assert "TakeOrderedAndProject" in text


def test_json_is_parsed_once_per_row(spark):
    text = plan(rq.parse_request_lines(request_lines(spark, folder())))
    assert text.count("from_json(") == 1
    assert text.count("parseJson") == 1  # for what is no object


def test_request_assembly_has_no_cartesian_product(spark):
    requests, _ = hist.build_requests(scan_messages(spark, folder()))
    text = plan(requests)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
