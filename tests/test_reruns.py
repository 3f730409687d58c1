"""Second runs, retries, sparse input and other time zones."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from chatdigest import schemas
from chatdigest.functions.wire import extract_completion
from chatdigest.operators import requests as rq
from chatdigest.operators import usage as us
from chatdigest.plans import history, requests, streams, usage
from chatdigest.sources import sinks
from chatdigest.sources.tables import scan_request_log, scan_usage_store
from chatdigest.sources.topics import file_transport, read_topic

from .helpers import lines, messages

GOOD = '{"channel": "1", "author": "a#1", "chat": []}'


def docs(spark, rows):
    """Usage documents (request_id, ingested_at) with the other columns filled in."""
    full = [(r, "1", "a#1", [None], at, at.date(), r, "/log", "1", None, ("a", "b", "c")) for r, at in rows]
    return spark.createDataFrame(full, schemas.USAGE_DOC)


def test_only_one_complete_json_value_is_accepted(spark):
    broken = [GOOD + "]", GOOD + "] junk", GOOD + "],[1", GOOD + "," + GOOD, GOOD + " x", GOOD + ',"1"']
    reasons = [r.reason for r in rq.parse_lines(lines(spark, [GOOD, *broken])).orderBy("line_no").collect()]
    assert reasons == [None] + ["not_json"] * len(broken)
    body = '{"choices": [{"text": "x"}]}'
    bodies = spark.createDataFrame([(body,), (body + "]",), (body + "],[1",)], "body string")
    assert [r.text for r in extract_completion(bodies).collect()] == ["x", None, None]


def test_second_ingest_adds_only_its_own_lines(spark, tmp_path):
    lines(spark, [GOOD, "junk"]).write.parquet(f"{tmp_path}/in/request_lines.parquet")
    transport = file_transport(f"{tmp_path}/topics")
    for run in (1, 2):
        found = requests.ingest_request_log(spark, f"{tmp_path}/in", f"{tmp_path}/out", transport)
        assert found.count() == 1
        assert read_topic(spark, transport, "chat-log").count() == run


def test_one_store_keeps_the_documents_of_two_topics(spark, tmp_path):
    lines(spark, [GOOD]).write.parquet(f"{tmp_path}/in/request_lines.parquet")
    transport = file_transport(f"{tmp_path}/topics")
    for run, topic in enumerate(("first", "second", "second"), 1):
        requests.ingest_request_log(spark, f"{tmp_path}/in", f"{tmp_path}/out", transport, topic)
        assert scan_usage_store(spark, f"{tmp_path}/out/usage-store").count() == run
    assert read_topic(spark, transport, "second").count() == 2


def test_ingest_without_a_usable_line(spark, tmp_path):
    lines(spark, ["junk"]).write.parquet(f"{tmp_path}/request_lines.parquet")
    assert requests.ingest_request_log(spark, str(tmp_path), f"{tmp_path}/out").count() == 0


def test_retry_on_the_next_day_replaces_the_batch(spark, tmp_path):
    for day in (1, 2):
        sinks.write_usage_store(docs(spark, [("r", dt.datetime(2024, 1, day))]), f"{tmp_path}/store", 7)
    assert [r.ingest_date.day for r in scan_usage_store(spark, f"{tmp_path}/store").collect()] == [2]


def test_stores_that_match_a_pattern_are_read_together(spark, tmp_path):
    for name in ("metrics-a", "metrics-b"):
        sinks.write_usage_store(docs(spark, [(name, dt.datetime(2024, 1, 1))]), f"{tmp_path}/{name}")
    assert {r.request_id for r in scan_usage_store(spark, f"{tmp_path}/metrics*").collect()} == {"metrics-a", "metrics-b"}


def test_clean_store_takes_what_a_grown_export_adds(spark, tmp_path):
    rows = [("r1", dt.datetime(2024, 1, 1)), ("r1", dt.datetime(2024, 1, 2)), ("r2", dt.datetime(2024, 1, 3))]
    for n in (2, 3, 3):
        docs(spark, rows[:n]).write.mode("overwrite").parquet(f"{tmp_path}/in/usage_docs.parquet")
        found = usage.usage_store_dedup(spark, f"{tmp_path}/in", f"{tmp_path}/store")
        assert {(r.request_id, r.copies) for r in found.collect()} == {("r1", 2), ("r2", 1)} if n == 3 else {("r1", 2)}


def test_a_batch_merged_twice_counts_once(spark, tmp_path):
    rows = [("r1", dt.datetime(2024, 1, 2)), ("r1", dt.datetime(2024, 1, 1)), ("r2", dt.datetime(2024, 1, 3))]

    def merge(some, batch_id):
        docs(spark, some).write.mode("overwrite").parquet(f"{tmp_path}/in/usage_docs.parquet")
        found = usage.usage_store_dedup(spark, f"{tmp_path}/in", f"{tmp_path}/store", batch_id)
        return {r.request_id: (r.copies, r.ingested_at.day) for r in found.collect()}

    assert merge(rows[:1], "a") == {"r1": (1, 2)}
    assert merge(rows[1:], "b") == merge(rows[1:], "b") == merge(rows[:1], "a") == {"r1": (2, 1), "r2": (1, 3)}
    assert merge(rows, "") == {"r1": (2, 1), "r2": (1, 3)}


def test_of_documents_ingested_together_one_with_an_author_stays(spark, tmp_path):
    first = docs(spark, [("r", dt.datetime(2024, 1, 1))])
    tied = [first.withColumns({"channel": F.lit(c).cast("string"), "author": F.lit(a).cast("string")})
            for c, a in ((None, "z"), ("a", None), ("c", "y"), ("b", "z"))]
    tied[0].union(tied[1]).union(tied[2]).union(tied[3]).write.parquet(f"{tmp_path}/usage_docs.parquet")
    assert [(r.channel, r.author, r.copies) for r in usage.usage_store_dedup(spark, str(tmp_path)).collect()] == [
        ("b", "z", 4)]


def test_a_merge_leaves_the_files_of_other_buckets(spark, tmp_path):
    def merge(ids):
        rows = [(i, "1", "a#1", f"text {i}", dt.datetime(2024, 1, 1)) for i in ids]
        messages(spark, rows).write.mode("overwrite").parquet(f"{tmp_path}/in/chat_messages.parquet")
        found = history.message_history_upsert(spark, f"{tmp_path}/in", f"{tmp_path}/history")
        return found.count(), {str(p) for p in (tmp_path / "history").rglob("*.parquet")}

    n, before = merge(range(200))
    again, after = merge([7])
    assert n == again == 200 and len(before - after) == len(after - before) == 1


def test_the_newest_day_comes_from_the_store_folders(spark, tmp_path):
    store = f"{tmp_path}/usage_docs.parquet"
    for batch, day in enumerate((3, 17, 9)):
        sinks.write_usage_store(docs(spark, [(f"r{day}", dt.datetime(2024, 1, day))]), store, batch)
    assert usage.newest_day(spark, str(tmp_path)) == dt.date(2024, 1, 17)
    week = usage.usage_week_filter(spark, str(tmp_path))
    assert "PartitionFilters: [isnotnull(ingest_date" in week._jdf.queryExecution().executedPlan().toString()
    assert [r.request_id for r in week.collect()] == ["r17"]


def test_null_chat_elements_stay_null_in_events(spark):
    event = sinks.usage_event_json(docs(spark, [("r", dt.datetime(2024, 1, 1))])).first()[0]
    assert '"chat":[null]' in event


def test_weeks_do_not_depend_on_the_machine(spark):
    rows = docs(spark, [("in", dt.datetime(2024, 1, 14, 0, 30)), ("out", dt.datetime(2024, 1, 13, 23, 30))])
    before = os.environ.get("TZ")
    try:
        os.environ["TZ"] = "America/New_York"
        time.tzset()
        found = [r.request_id for r in us.filter_time_range(rows, "2024-01-17").select("request_id").collect()]
    finally:
        os.environ["TZ"] = before or "UTC"
        time.tzset()
    assert found == ["in"]


def test_dashboard_of_another_zone_has_each_panel_once(spark):
    rows = docs(spark, [("a", dt.datetime(2024, 1, 14, 12)), ("b", dt.datetime(2024, 1, 21, 2))])
    found = us.usage_dashboard(rows, "2024-01-17", tz="America/New_York").where(F.col("panel") == "total").collect()
    assert [r.n for r in found] == [2]


def test_empty_store_counts_zero(spark, tmp_path):
    docs(spark, []).write.parquet(f"{tmp_path}/usage_docs.parquet")
    assert usage.usage_total(spark, str(tmp_path)).first()[0] == 0
    assert [(r.panel, r.n) for r in usage.weekly_usage_dashboard(spark, str(tmp_path)).collect()] == [("total", 0)]


def test_lines_of_a_file_in_many_splits_keep_their_numbers(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    texts = {name: [f"{name} {i} " + "x" * (i % 50) for i in range(n)] + ["", "last"] for name, n in (("a", 900), ("b", 3))}
    for name, some in texts.items():
        (tmp_path / "logs" / name).write_text("\n".join(some) + ("\n" if name == "a" else ""))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
        rows = scan_request_log(spark, f"{tmp_path}/logs", "/bots")
        assert sorted(map(tuple, rows.collect())) == sorted(
            (f"/bots/{name}", i, text) for name, some in texts.items() for i, text in enumerate(some, 1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_log_directory_is_ingested_once(spark, tmp_path):
    logs, out = tmp_path / "logs", str(tmp_path / "out")
    transport = file_transport(f"{tmp_path}/topics")
    logs.mkdir()

    def run():
        found = streams.ingest_log_directory(spark, str(logs), out, transport).count()
        return found, read_topic(spark, transport, "chat-log").count() if found else 0

    assert run() == (0, 0)
    (logs / "a.jsonl").write_text("junk\n")
    assert run() == (0, 0)
    (logs / "b.jsonl").write_text(f"{GOOD}\n\n{GOOD}\n")
    assert run() == run() == (2, 2)
    (logs / "c.jsonl").write_text(f"{GOOD}\n")
    os.utime(logs / "c.jsonl", (0, 0))
    assert run() == (3, 3)
    assert spark.read.parquet(f"{out}/rejects").count() == 2
    (logs / "_d.jsonl").write_text(f"{GOOD}\n")
    with pytest.raises(ValueError, match="_d.jsonl"):
        run()
