"""Every sink reads back equal to what was written."""

import datetime as dt

from pyspark.sql import functions as F

from chatdigest.operators import history as hist
from chatdigest.operators import requests as rq
from chatdigest.plans import usage as usage_jobs
from chatdigest.sources import sinks
from chatdigest.sources.tables import scan_request_log, scan_usage_store, usage_docs
from chatdigest.sources.topics import file_transport, read_topic

from .conftest import data_dir
from .helpers import messages, ts


def test_request_log_round_trip(spark, tmp_path):
    # Invented history: a command asking for two messages and one asking for none.
    rows = [(1, "9001", "ann#0001", "hello ünïcode\nsecond line", ts("2024-01-01 09:00:00")),
            (2, "9001", "bob#0002", None, ts("2024-01-01 09:00:00.5")),
            (3, "9001", "ann#0001", "!summarize 3", ts("2024-01-01 09:00:01.089")),
            (4, "9001", "cy#0003", "!summarize 0", ts("2024-01-01 09:00:02"))]
    requests, _ = hist.build_requests(messages(spark, rows))
    target = sinks.write_request_log(requests, str(tmp_path / "log"), "batch-1")
    back = rq.parse_request_lines(scan_request_log(spark, target))
    got = sorted((r["channel"], r["author"], [tuple(m) for m in r["chat"]]) for r in back.collect())
    want = sorted((r["channel"], r["author"], [tuple(m) for m in r["chat"]]) for r in requests.collect())
    assert got == want
    raw = spark.read.text(target).collect()
    assert any('"date":"2024-01-01 09:00:00"' in r["value"] for r in raw)
    assert any('"date":"2024-01-01 09:00:01.089000"' in r["value"] for r in raw)
    assert any('"content":null' in r["value"] for r in raw)


def test_usage_store_round_trip(spark, tmp_path):
    folder = f"{data_dir()}/sf0.01"
    docs = usage_docs(spark, folder)
    sinks.write_usage_store(docs, str(tmp_path / "store"))
    back = scan_usage_store(spark, str(tmp_path / "store"))
    cols = ["request_id", "channel", "author", "ingested_at", "ingest_date", "raw"]
    assert back.select(*cols).exceptAll(docs.select(*cols)).count() == 0
    assert docs.select(*cols).exceptAll(back.select(*cols)).count() == 0
    week = usage_jobs.usage_week_filter(spark, folder, as_of=dt.date(2024, 1, 17))
    plan = back.filter(F.col("ingest_date") == F.lit(dt.date(2024, 1, 15)))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "ingest_date" in plan
    assert week.count() > 0


def test_replayed_usage_parses_back(spark):
    folder = f"{data_dir()}/sf0.01"
    records = usage_jobs.replay_usage_to_topic(spark, folder)
    docs = usage_docs(spark, folder)
    assert records.count() == docs.count()
    assert records.filter(F.col("key").isNotNull()).count() == 0
    back = records.select(F.from_json(F.col("value").cast("string"), docs.schema,
                                      {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("d")).select("d.*")
    cols = ["request_id", "channel", "author", "ingested_at", "ingest_date", "raw", "source_path", "host", "stream"]
    assert back.select(*cols).exceptAll(docs.select(*cols)).count() == 0


def test_reply_topic_round_trip(spark, tmp_path):
    transport = file_transport(str(tmp_path / "topics"))
    replies = spark.createDataFrame([("42", "summary ✓"), ("7", "")], "key string, value string")
    sinks.publish_replies(replies, transport, "replies", batch_no=1)
    sinks.publish_replies(replies, transport, "replies", batch_no=2)
    back = read_topic(spark, transport, "replies").collect()
    assert sorted((r["key"].decode(), r["value"].decode()) for r in back) == sorted(
        [("42", "summary ✓"), ("7", "")] * 2)
    by_partition = {}
    for r in back:
        by_partition.setdefault(r["partition"], []).append(r["offset"])
    assert all(len(set(v)) == len(v) for v in by_partition.values())


def test_kafka_options():
    from chatdigest.sources.topics import kafka_read_options, kafka_transport, kafka_write_options

    # A made-up broker address; nothing connects to it.
    t = kafka_transport("broker-1:9092", **{"kafka.security.protocol": "PLAINTEXT"})
    assert kafka_read_options(t, "chat-log") == {
        "kafka.bootstrap.servers": "broker-1:9092", "subscribe": "chat-log",
        "startingOffsets": "earliest", "kafka.security.protocol": "PLAINTEXT"}
    assert kafka_write_options(t, "send-to-channel")["topic"] == "send-to-channel"


def test_history_upsert_is_idempotent(spark, tmp_path):
    from chatdigest.plans import history as hist_jobs
    folder = f"{data_dir()}/sf0.01"
    path = str(tmp_path / "history")
    first = sorted(tuple(r) for r in hist_jobs.message_history_upsert(spark, folder, history_path=path).collect())
    again = sorted(tuple(r) for r in hist_jobs.message_history_upsert(spark, folder, history_path=path).collect())
    assert first == again
    assert len(first) == len({r[0] for r in first})


def test_later_fetch_wins_in_history_upsert(spark):
    from chatdigest.operators.history import latest_fetches
    from .helpers import messages
    old = messages(spark, [(1, "c", "a", "draft", ts("2024-01-01 09:00:00"), ts("2024-01-01 10:00:00"))])
    new = messages(spark, [(1, "c", "a", "edited", ts("2024-01-01 09:00:00"), ts("2024-01-02 10:00:00"))])
    assert [r["content"] for r in latest_fetches(old.unionByName(new)).collect()] == ["edited"]
    assert [r["content"] for r in latest_fetches(latest_fetches(old.unionByName(new)).unionByName(old)).collect()] == ["edited"]


def test_clean_usage_store_merges_a_batch_once(spark, tmp_path):
    from chatdigest.plans import usage as usage_jobs
    folder = f"{data_dir()}/sf0.01"
    path = str(tmp_path / "clean")
    first = sorted(tuple(r) for r in usage_jobs.usage_store_dedup(spark, folder, store_path=path, batch_id="b1").collect())
    again = sorted(tuple(r) for r in usage_jobs.usage_store_dedup(spark, folder, store_path=path, batch_id="b1").collect())
    assert first == again
    twice = {r["request_id"]: r["copies"] for r in
             usage_jobs.usage_store_dedup(spark, folder, store_path=path, batch_id="b2").collect()}
    assert all(twice[r[0]] == 2 * r[-1] for r in first)
