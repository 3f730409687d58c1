"""Request JSON parsing and encoding, transcripts, completions and reply decoding."""

import json

import pytest
from pyspark.sql import functions as F

from chatdigest.functions import text as tx
from chatdigest.operators import completions as cp
from chatdigest.operators import replies as rp
from chatdigest.operators import requests as rq

from .helpers import lines

# Invented request log lines for the test; channel ids and people are made up.
GOOD = {"channel": "900000000000000001", "author": "ada#0001",
        "chat": [{"author": "ada#0001", "content": "!summarize 2", "date": "2024-01-01 09:00:01.089000"},
                 {"author": "bo#0002", "content": "Release moves to Friday", "date": "2024-01-01 09:00:00"}]}
LINES = [
    (json.dumps(GOOD), None),
    (json.dumps({**GOOD, "@version": "1", "extra": {"x": [1, 2]}}), None),
    (json.dumps({**GOOD, "channel": 7}), None),
    (json.dumps({**GOOD, "channel": 606494566849085440}), None),
    (json.dumps({**GOOD, "chat": []}), None),
    (json.dumps({**GOOD, "chat": [{"author": "a", "content": None, "date": "soon"}]}), None),
    ("", "empty"),
    ("   \t", "empty"),
    ("not json", "not_json"),
    (json.dumps(GOOD)[:40], "not_json"),
    (json.dumps(GOOD) + " {}", "not_json"),
    (json.dumps(GOOD) + "}", "not_json"),
    (json.dumps(GOOD) + ',"x": 1', "not_json"),
    (json.dumps(GOOD).replace('"', "'"), "not_json"),
    ("5 6", "not_json"),
    ("null", "not_object"),
    ("[1, 2]", "not_object"),
    ('"text"', "not_object"),
    (json.dumps({k: v for k, v in GOOD.items() if k != "channel"}), "no_channel"),
    (json.dumps({**GOOD, "channel": None}), "no_channel"),
    (json.dumps({**GOOD, "channel": 12.0}), "no_channel"),
    (json.dumps({**GOOD, "channel": True}), "no_channel"),
    (json.dumps({**GOOD, "author": None}), "no_author"),
    (json.dumps({**GOOD, "author": 5}), "no_author"),
    (json.dumps({k: v for k, v in GOOD.items() if k != "chat"}), "bad_chat"),
    (json.dumps({**GOOD, "chat": "x"}), "bad_chat"),
    (json.dumps({**GOOD, "chat": None}), "bad_chat"),
    (json.dumps({**GOOD, "chat": [None]}), "bad_chat"),
    (json.dumps({**GOOD, "chat": ["text"]}), "bad_chat"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = lines(spark, [t for t, _ in LINES])
    return {r["line_no"]: r for r in rq.parse_lines(df).collect()}


@pytest.mark.parametrize("idx", range(len(LINES)))
def test_reasons(parsed, idx):
    assert parsed[idx + 1]["reason"] == LINES[idx][1]


def test_fields(parsed):
    first = parsed[1]
    assert first["channel"] == "900000000000000001" and first["author"] == "ada#0001"
    assert [m["content"] for m in first["chat"]] == ["!summarize 2", "Release moves to Friday"]
    assert str(first["chat"][0]["date"]) == "2024-01-01 09:00:01.089000"
    assert parsed[3]["channel"] == "7"
    assert parsed[4]["channel"] == "606494566849085440"
    assert parsed[5]["chat"] == []
    soon = parsed[6]["chat"][0]
    assert soon["date"] is None and soon["content"] is None


def test_a_request_of_any_size_is_accepted(spark, tmp_path):
    message = '{"author": "ada#0001", "content": "' + "x" * 1_000_000 + '"}'
    request = '{"channel": "1", "author": "ada#0001", "chat": [' + ",".join([message] * 140) + "]}"
    (tmp_path / "log").write_text(f"{request}\n{request}] junk\n")
    found = rq.parse_lines(spark.read.text(str(tmp_path / "log")), "value").select(
        "reason", F.size("chat"), F.length(F.col("chat")[139]["content"]))
    assert {tuple(r) for r in found.collect()} == {(None, 140, 1_000_000), ("not_json", None, None)}


def test_roundtrip(spark):
    texts = [t for t, reason in LINES if reason is None]
    requests = rq.parse_request_lines(lines(spark, texts))
    encoded = rq.request_log_lines(requests).withColumnRenamed("json", "line")
    again = rq.parse_request_lines(encoded)
    key = ["source_path", "line_no"]
    a = {tuple(r[k] for k in key): (r["channel"], r["author"], r["chat"]) for r in requests.collect()}
    b = {tuple(r[k] for k in key): (r["channel"], r["author"], r["chat"]) for r in again.collect()}
    assert a == b
    one = json.loads(encoded.orderBy("line_no").first()["line"])
    assert one["chat"][1]["date"] == "2024-01-01 09:00:00"
    assert one["chat"][0]["date"] == "2024-01-01 09:00:01.089000"


def test_prompt_and_lines(spark):
    df = spark.createDataFrame(
        [(1, [("a", None, None), ("b", "x\ny", None)]), (2, [])],
        "k int, chat array<struct<author:string,content:string,date:timestamp>>")
    got = {r["k"]: r["p"] for r in df.select("k", tx.build_prompt(F.col("chat")).alias("p")).collect()}
    assert got[1] == "[None]a: None\n[None]b: x\ny\nTl;Dr:"
    assert got[2] == "\nTl;Dr:"


def test_completion_text(spark):
    # Made-up completion-service bodies for the test, including broken ones.
    bodies = [
        json.dumps({"choices": [{"text": "\n\nhi ", "finish_reason": "stop"}]}),
        json.dumps({"choices": [{"text": "  two 　 ", "finish_reason": "length"}, {"text": "other"}]}),
        json.dumps({"choices": []}),
        json.dumps({"error": {"message": "rate limited"}}),
        json.dumps({"choices": [{"text": 5}]}),
        None,
        "not json",
    ]
    df = spark.createDataFrame([("r", i + 1, 200, b, None, None) for i, b in enumerate(bodies)],
                               "request_id string, attempt int, status int, body string, error string, received_at timestamp")
    got = {r["attempt"]: (r["text"], r["finish_reason"]) for r in cp.extract_completions(df).collect()}
    assert got == {1: ("hi", "stop"), 2: ("two", "length")}


def test_reply_routing(spark):
    directory = spark.createDataFrame([("42",), ("7",)], "channel string")
    # Invented reply records: the 0xFF byte is deliberately invalid UTF-8.
    records = spark.createDataFrame([
        (b"42", b"hello", 0, 1), (b"0042", b"again", 0, 2), (b"x1", b"v", 0, 3), (None, b"v", 0, 4),
        (b"7", b"\xff", 0, 5), (b"99", b"v", 0, 6), (b"7", b"", 1, 1), (b"-7", b"v", 1, 2),
        (b"99999999999999999999", b"v", 1, 3)],
        "key binary, value binary, partition int, offset bigint")
    routed = rp.number_outbox(rp.route_replies(records, directory))
    got = {(r["partition"], r["offset"]): (r["outcome"], r["channel"], r["text"], r["position"]) for r in routed.collect()}
    assert got == {
        (0, 1): ("delivered", "42", "hello", 1), (0, 2): ("delivered", "42", "again", 2),
        (0, 3): ("bad_key", None, None, None), (0, 4): ("bad_key", None, None, None),
        (0, 5): ("bad_value", None, None, None), (0, 6): ("unknown_channel", None, None, None),
        (1, 1): ("delivered", "7", "", 1), (1, 2): ("bad_key", None, None, None),
        (1, 3): ("bad_key", None, None, None)}


def test_token_counts_take_integers_only(spark):
    # Made-up completion bodies for the test.
    bodies = [
        json.dumps({"choices": [], "usage": {"prompt_tokens": 10, "completion_tokens": 5, "total_tokens": 15}}),
        '{"usage": {"prompt_tokens": 12.0, "completion_tokens": "7", "total_tokens": 3}}',
        json.dumps({"usage": "none"}),
        json.dumps({"error": {"message": "busy"}}),
        None,
    ]
    df = spark.createDataFrame([("r", i + 1, 200, b, None, None) for i, b in enumerate(bodies)],
                               "request_id string, attempt int, status int, body string, error string, received_at timestamp")
    df = df.withColumn("received_at", F.lit("2024-01-05 10:00:00").cast("timestamp"))
    row = cp.token_usage_by_day(df).collect()[0]
    assert (row["responses"], row["prompt_tokens"], row["completion_tokens"], row["total_tokens"]) == (2, 10, 5, 18)


def test_final_attempt_decides_the_outcome(spark):
    ok = json.dumps({"choices": [{"text": " fine "}]})
    rows = [("a", 1, 500, json.dumps({"error": {}}), None), ("a", 2, 200, ok, None),
            ("b", 1, 200, ok, None), ("b", 2, None, None, "timeout")]
    df = spark.createDataFrame([r + (None,) for r in rows],
                               "request_id string, attempt int, status int, body string, error string, received_at timestamp")
    got = {r["request_id"]: (r["attempts"], r["final_attempt"], r["status"], r["summary"])
           for r in cp.completion_outcomes(df, fallback="FALLBACK").collect()}
    assert got == {"a": (2, 2, "ok", "fine"), "b": (2, 2, "backend_error", "FALLBACK")}


def test_outbox_positions_across_offset_blocks(spark):
    import random
    from chatdigest.operators.replies import OUTBOX_BLOCK
    rnd = random.Random(5)
    # Made-up routed replies: two channels, offsets spread over many blocks and two partitions.
    rows = [(p, rnd.randrange(0, 40 * OUTBOX_BLOCK), rnd.choice(["1", "2"]), "t", "delivered")
            for p in (0, 1) for _ in range(300)]
    rows = list({(r[0], r[1]): r for r in rows}.values())
    routed = spark.createDataFrame(rows, "partition int, offset bigint, channel string, text string, outcome string")
    got = {(r["partition"], r["offset"]): r["position"] for r in rp.number_outbox(routed).collect()}
    for channel in ("1", "2"):
        ordered = sorted((r[0], r[1]) for r in rows if r[2] == channel)
        assert [got[k] for k in ordered] == list(range(1, len(ordered) + 1))
