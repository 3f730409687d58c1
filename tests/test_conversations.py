"""Conversations and lost requests against direct computations."""

import datetime as dt
import random

from chatdigest.operators import conversations
from chatdigest.operators.completions import request_funnel
from chatdigest.plans import history, tracking
from chatdigest.sources.topics import file_transport, read_topic

from .conftest import data_dir
from .helpers import messages
from .test_summaries import VOCAB, brute_summary


def brute_digests(rows, gap):
    out = {}
    for channel in {r[1] for r in rows}:
        current, last = [], None
        for row in [*sorted({r[0]: r for r in rows if r[1] == channel}.values(), key=lambda r: (r[4], r[0])), None]:
            if current and (row is None or row[4] - last > gap):
                chat = [(r[2], r[3], r[4]) for r in reversed(current)]
                out[channel, current[0][4]] = (last, len(current), len({r[2] for r in current}), brute_summary(chat))
                current = []
            if row:
                current.append(row)
                last = row[4]
    return out


def test_conversations_match_brute_force(spark, tmp_path):
    rnd = random.Random(5)
    rows, at = [], dt.datetime(2024, 1, 1)
    # Made-up history; some pauses are exactly the gap, some conversations last for days.
    for i in range(400):
        at += dt.timedelta(hours=rnd.choice([0, 0, 1, 3, 3, 6, 6, 7, 60]))
        text = None if rnd.random() < 0.1 else " ".join(rnd.choices(VOCAB, k=rnd.randrange(0, 6)))
        rows.append((i, rnd.choice("112"), rnd.choice(["ann#1", "bob#2"]), text, at))
    rows += rows[:20]
    got = {(r["channel"], r["started_at"]): (r["ended_at"], r["messages"], r["authors"], r["summary"]) for r in
           conversations.conversation_digests(messages(spark, rows), str(tmp_path / "rows")).collect()}
    assert got == brute_digests(rows, dt.timedelta(hours=6))


def test_lost_requests_are_the_unanswered_ones(spark, tmp_path):
    folder = f"{data_dir()}/sf0.01"
    transport = file_transport(str(tmp_path / "topics"))
    lost = {r["request_id"]: r for r in tracking.requeue_lost_requests(spark, folder, transport).collect()}
    totals = tracking.request_reply_latency(spark, folder).groupBy().sum("commands", "answered").first()
    built = {r["request_id"]: r for r in history.build_requests(spark, folder).collect()}
    assert len(lost) == totals[0] - totals[1] > 0
    assert all(r["chat"] == built[i]["chat"] and r["n"] == built[i]["n"] for i, r in lost.items())
    assert {r["lost_at"] for r in lost.values()} == {"ingest", "summary", "delivery"}
    assert read_topic(spark, transport, "chat-log").count() == len(lost)


def test_channel_digest_matches_a_direct_computation(spark, tmp_path):
    rnd = random.Random(8)
    # Made-up history of three channels, one with fewer messages than a digest holds.
    rows = [(i, "1112"[i % 4] if i else "3", rnd.choice(["ann#1", "bob#2"]),
             None if rnd.random() < 0.1 else " ".join(rnd.choices(VOCAB, k=4)),
             dt.datetime(2024, 1, 1, 9, rnd.randrange(60), 0, rnd.choice([0, 89000]))) for i in range(60)]
    messages(spark, rows + rows[-9:]).write.parquet(f"{tmp_path}/chat_messages.parquet")
    want = {}
    for channel in "123":
        latest = sorted((r for r in rows if r[1] == channel), key=lambda r: (r[4], r[0]), reverse=True)[:5]
        prompt = "\n".join(f"[{at}]{author}: {text}" for _, _, author, text, at in latest) + "\nTl;Dr:"
        want[channel] = (len(latest), prompt, brute_summary([r[2:] for r in latest]))
    found = history.channel_digest(spark, str(tmp_path)).collect()
    assert {r["channel"]: (r["n_messages"], r["prompt"], r["summary"]) for r in found} == want


def test_request_funnel_counts_matching_requests(spark):
    at = dt.datetime(2024, 1, 1, 9)
    # Made-up commands: summarized on a second call, given the fallback, never called, never stored, invalid.
    commands = spark.createDataFrame([(i, "7", at, i != 5) for i in range(1, 6)],
                                     "message_id bigint, channel string, ts timestamp, valid boolean")
    usage = spark.createDataFrame([("7:1",), ("7:1",), ("7:2",), ("7:3",), ("7:5",), (None,)], "request_id string")
    text = '{"choices": [{"text": "x"}]}'
    responses = spark.createDataFrame([("7:1", 1, None), ("7:1", 2, text), ("7:2", 1, text), ("7:2", 2, "{}"), ("7:4", 1, text)],
                                      "request_id string, attempt int, body string")
    assert [tuple(r) for r in request_funnel(commands, usage, responses).collect()] == [(at.date(), 5, 4, 3, 1, 1)]
