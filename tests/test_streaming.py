"""Streams equal batch, survive restarts, and replace retried batches."""

import datetime as dt
import json
import os

import pytest

from pyspark.sql import functions as F

from chatdigest import schemas
from chatdigest.operators import requests as rq
from chatdigest.plans import streams
from chatdigest.sources.topics import file_transport, read_topic
from chatdigest.streaming import assemble, ingest, replies
from chatdigest.operators import history as hist

from .conftest import data_dir

# Invented request log content for the test; ids and people are made up.
def request_line(channel, author, texts):
    chat = [{"author": author, "content": t, "date": f"2024-01-0{i + 1} 09:00:00"} for i, t in enumerate(texts)]
    return json.dumps({"channel": channel, "author": author, "chat": chat})


def write_log(folder, name, lines_):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines_) + "\n")


def test_log_stream_resumes_without_repeats(spark, tmp_path):
    logs, out = str(tmp_path / "logs"), str(tmp_path / "out")
    ck = str(tmp_path / "checkpoint")
    write_log(logs, "requests-2024-01-01.jsonl",
              [request_line("1", "ada#0001", ["release friday meeting"]), "", "not json"])
    write_log(logs, "requests-2024-01-02.jsonl", [request_line("2", "bo#0002", ["deploy deploy ticket", "merge ticket"])])

    def run():
        ingest.stream_request_log(ingest.line_stream(spark, logs, source_root="/srv/logs"), out, ck)
        return {(r["source_path"], r["line_no"]) for r in spark.read.parquet(f"{out}/requests").collect()}

    first = run()
    assert first == {("/srv/logs/requests-2024-01-01.jsonl", 1), ("/srv/logs/requests-2024-01-02.jsonl", 1)}
    rejects = {(r["line_no"], r["reason"]) for r in spark.read.parquet(f"{out}/rejects").collect()}
    assert rejects == {(2, "empty"), (3, "not_json")}
    batches = len(os.listdir(f"{out}/requests"))
    assert run() == first                             # restart, nothing new: nothing emitted
    assert len(os.listdir(f"{out}/requests")) == batches
    write_log(logs, "requests-2024-01-03.jsonl", [request_line("3", "cy#0003", ["one"])])
    third = run() - first
    assert third == {("/srv/logs/requests-2024-01-03.jsonl", 1)}


def test_stream_request_log_equals_batch(spark):
    folder = f"{data_dir()}/sf0.01"
    streamed = streams.stream_request_log(spark, folder)
    batch = rq.parse_request_lines(spark.read.parquet(f"{folder}/request_lines.parquet"))
    key = ["source_path", "line_no"]
    assert streamed.count() == batch.count()
    assert streamed.join(batch, key, "left_anti").count() == 0


def test_fan_out_store_and_topic_hold_each_line_once(spark):
    rows = streams.stream_fan_out(spark, f"{data_dir()}/sf0.01").collect()
    assert rows and all(r["in_store"] and r["in_topic"] for r in rows)


def test_retried_batch_replaces_its_output(spark, tmp_path):
    lines = spark.createDataFrame([("/logs/a.jsonl", 1, request_line("1", "ada#0001", ["hello world"]))],
                                  schemas.REQUEST_LINES)
    store, topics = str(tmp_path / "store"), file_transport(str(tmp_path / "topics"))
    docs = rq.add_ingest_envelope(rq.parse_lines(lines))
    from chatdigest.sources import sinks
    for _ in range(2):   # the same batch id written twice, as after a retry
        sinks.write_usage_store(docs, store, batch_id=5)
        sinks.publish_requests(docs, topics, "chat-log", batch_no=5)
    assert spark.read.parquet(store).count() == 1
    assert read_topic(spark, topics, "chat-log").count() == 1


def test_reply_stream_restart_and_new_records(spark, tmp_path):
    src = str(tmp_path / "requests")
    values = [request_line("11", "ada#0001", ["deploy friday", "deploy ticket"]).encode(), b"\xff", None]

    def publish(batch, start):
        spark.createDataFrame([(None, v, "chat-log", 0, start + i, None) for i, v in enumerate(batch)],
                              schemas.TOPIC_RECORD).write.mode("append").parquet(src)

    publish(values, 0)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    transport = file_transport(str(tmp_path / "topics"))

    def run():
        replies.stream_summaries(read_topic(spark, file_transport(str(tmp_path)), "requests", stream=True),
                                 out, transport, "replies", ck)
        return {(r["partition"], r["offset"]): r["value"] for r in spark.read.parquet(f"{out}/replies").collect()}

    first = run()
    assert first == {(0, 0): "deploy friday\ndeploy ticket"}
    assert run() == first
    publish([request_line("12", "bo#0002", ["only message here"]).encode()], 10)
    assert run() == {**first, (0, 10): "only message here"}
    topic = read_topic(spark, transport, "replies").collect()
    assert sorted(r["key"].decode() for r in topic) == ["11", "12"]


def test_live_daily_counts_match_batch(spark):
    folder = f"{data_dir()}/sf0.01"
    got = {r["day"]: r["requests"] for r in streams.live_daily_usage(spark, folder).collect()}
    usage = spark.read.parquet(f"{folder}/usage_docs.parquet")
    expected = {r["day"]: r["n"] for r in usage.groupBy(F.to_date("ingested_at").alias("day"))
                .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == expected


def test_assembled_requests_match_batch_when_in_order(spark, tmp_path):
    from .test_history import random_history
    from .helpers import messages
    rows = random_history(9, 200)
    # One file per message in time order, so the stream sees history in order.
    src = str(tmp_path / "messages")
    df = messages(spark, rows).dropDuplicates(["message_id"]).orderBy("ts", "message_id")
    df.coalesce(1).write.parquet(src)
    out = str(tmp_path / "out")
    assemble.assemble_requests(spark.readStream.schema(schemas.CHAT_MESSAGES).parquet(src), out, str(tmp_path / "ck"))
    got = {r["request_id"]: [m["content"] for m in r["chat"]]
           for r in spark.read.schema(schemas.ASSEMBLED_REQUEST).parquet(f"{out}/requests").collect()}
    expected = {r["request_id"]: [m["content"] for m in r["chat"]]
                for r in hist.build_requests(messages(spark, rows))[0].collect()}
    assert got == expected


def test_model_reply_stream_one_reply_per_valid_record(spark):
    folder = f"{data_dir()}/sf0.01"
    replies_ = streams.summarize_request_stream(spark, folder)
    decoded = rq.decode_request_records(spark.read.parquet(f"{folder}/request_records.parquet"))
    valid = decoded.filter(F.col("reason").isNull()).select("partition", "offset")
    assert replies_.count() == valid.count()
    assert replies_.join(valid, ["partition", "offset"], "left_anti").count() == 0
    assert {r["status"] for r in replies_.select("status").distinct().collect()} <= {"ok", "backend_error"}


def test_resume_requires_recorded_progress(spark, tmp_path):
    import pytest
    from chatdigest.streaming.runner import stream_resume
    src = str(tmp_path / "lines")
    spark.createDataFrame([("/l.jsonl", 1, "{}")], schemas.REQUEST_LINES).write.parquet(src)
    stream = ingest.line_stream(spark, src, kind="table")
    with pytest.raises(FileNotFoundError):
        stream_resume(stream, lambda b, i: None, str(tmp_path / "missing"))


def test_live_counts_drop_events_behind_the_watermark(spark, tmp_path):
    from chatdigest.streaming import live
    import datetime as dt
    src = str(tmp_path / "usage")

    def publish(days):
        rows = [(f"c:{i}", "c", "a", None, dt.datetime(2024, 1, d, 12), dt.date(2024, 1, d), "{}", "/l", "1",
                 None, None) for i, d in enumerate(days)]
        spark.createDataFrame(rows, schemas.USAGE_DOC).write.mode("append").parquet(src)

    table, ck = str(tmp_path / "daily"), str(tmp_path / "ck")

    def run():
        counts = live.daily_counts_stream(live.usage_stream(spark, src, max_files_per_trigger=1), "2 days")
        live.keep_daily_counts(counts, table, ck)
        return {r["day"].day: r["requests"] for r in spark.read.schema(schemas.DAILY_REQUESTS).parquet(table).collect()}

    publish([10, 10, 11])
    assert run() == {10: 2, 11: 1}
    publish([11, 1])      # Jan 1 is nine days behind the newest event: dropped
    assert run() == {10: 2, 11: 2}


def test_same_request_twice_gives_two_replies(spark, tmp_path):
    value = request_line("21", "ada#0001", ["deploy friday", "deploy ticket"]).encode()
    src = str(tmp_path / "requests")
    spark.createDataFrame([(None, value, "chat-log", 0, 0, None), (None, value, "chat-log", 0, 5, None)],
                          schemas.TOPIC_RECORD).write.parquet(src)
    out = str(tmp_path / "out")
    replies.stream_summaries(read_topic(spark, file_transport(str(tmp_path)), "requests", stream=True),
                             out, file_transport(str(tmp_path / "topics")), "replies", str(tmp_path / "ck"))
    got = sorted((r["offset"], r["key"], r["value"]) for r in spark.read.parquet(f"{out}/replies").collect())
    assert got == [(0, "21", "deploy friday\ndeploy ticket"), (5, "21", "deploy friday\ndeploy ticket")]


@pytest.mark.parametrize("max_buffer", [10_000, 3])
def test_assembled_requests_carry_buffers_across_batches(spark, tmp_path, max_buffer):
    from .test_history import random_history
    from .helpers import messages
    rows = random_history(11, 240)
    ordered = sorted({r[0]: r for r in rows}.values(), key=lambda r: (r[4], r[0]))
    src = str(tmp_path / "messages")
    for i in range(4):   # four files in time order, one micro-batch each
        part = ordered[i * 60:(i + 1) * 60]
        messages(spark, part).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(schemas.CHAT_MESSAGES).option("maxFilesPerTrigger", 1).parquet(src)
    out = str(tmp_path / "out")
    assemble.assemble_requests(stream, out, str(tmp_path / "ck"), max_buffer=max_buffer)
    got = {r["request_id"]: [m["content"] for m in r["chat"]]
           for r in spark.read.schema(schemas.ASSEMBLED_REQUEST).parquet(f"{out}/requests").collect()}
    expected = {r["request_id"]: [m["content"] for m in r["chat"]]
                for r in hist.build_requests(messages(spark, rows))[0].collect()}
    assert got == expected


def test_long_requests_are_whole_and_repeated_fetches_change_nothing(spark, tmp_path):
    from .helpers import messages
    src, out = str(tmp_path / "messages"), str(tmp_path / "out")
    start = dt.datetime(2024, 1, 1, 9)
    # Made-up history: 1,300 messages, then a command for 1,200 and one for 3 of them.
    rows = [(i, "1", "ann#0001", f"message {i}", start + dt.timedelta(seconds=i)) for i in range(1300)]
    asks = [(2000, "1", "bob#0002", "!summarize 1200", start + dt.timedelta(seconds=2000)),
            (2001, "1", "bob#0002", "!summarize 3", start + dt.timedelta(seconds=2001))]

    def fetch(part):
        messages(spark, part).coalesce(1).write.mode("append").parquet(src)
        assemble.assemble_requests(spark.readStream.schema(schemas.CHAT_MESSAGES).parquet(src), out,
                                   str(tmp_path / "ck"), max_buffer=1000)
        found = spark.read.schema(schemas.ASSEMBLED_REQUEST).parquet(f"{out}/requests").collect()
        return sorted((r["request_id"], len(r["chat"]), r["chat"][-1]["content"]) for r in found)

    assert fetch(rows) == []
    want = [("1:2000", 1200, "message 101"), ("1:2001", 3, "message 1299")]
    assert fetch(asks) == want
    assert fetch(asks + rows[:5]) == want


def test_overdue_commands_alert_once_across_batches_and_restarts(spark, tmp_path):
    from chatdigest.streaming import alerts
    from .helpers import messages
    start = dt.datetime(2024, 1, 1, 9)

    def at(seconds):
        return start + dt.timedelta(seconds=seconds)

    # Made-up commands: answered in time, too late, at the last moment, in another channel, never, and a wrong one.
    asks = {1: 0, 2: 10, 3: 20, 4: 30, 5: 40}
    answers = [(1, "1", 60), (2, "1", 311), (3, "1", 320), (4, "2", 50)]
    batches = [([(i, "1", "ann#0001", "!summarize 3", at(s)) for i, s in asks.items() if i != 5]
                + [(6, "1", "ann#0001", "!summarize x", at(5))], answers[:1]),
               ([(5, "1", "ann#0001", "!summarize 1", at(40)), (4, "1", "ann#0001", "!summarize 3", at(30))], answers[1:]),
               ([(90, "1", "bob#0002", "later", at(90_000))], [(None, "1", 90_000)]),
               ([(91, "1", "bob#0002", "later", at(90_001))], [(None, "1", 90_001)]),
               ([(2, "1", "ann#0001", "!summarize 3", at(10))], [])]
    directory = spark.createDataFrame([(c, 1, c, "text", start, None) for c in "12"], schemas.CHANNEL_DIRECTORY)
    for said, replied in batches:
        messages(spark, said).write.mode("append").parquet(f"{tmp_path}/said")
        spark.createDataFrame([(i, c.encode(), b"ok", "replies", 0, s, at(s)) for i, c, s in replied],
                              schemas.COMMAND_REPLIES).write.mode("append").parquet(f"{tmp_path}/replied")
        said, replied = (spark.readStream.schema(schema).parquet(f"{tmp_path}/{name}") for name, schema in (
            ("said", schemas.CHAT_MESSAGES), ("replied", schemas.COMMAND_REPLIES)))
        alerts.alert_overdue(alerts.overdue_commands(said, replied, directory), f"{tmp_path}/alerts", f"{tmp_path}/ck")
    found = spark.read.schema(schemas.OVERDUE_COMMAND).parquet(f"{tmp_path}/alerts").collect()
    assert sorted(r.message_id for r in found) == [2, 4, 5]
