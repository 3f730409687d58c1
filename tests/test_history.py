"""Latest messages, history numbering and request assembly against brute force."""

import datetime as dt
import random

import pytest

from chatdigest.operators import history as hist

from .helpers import messages, ts


def brute_requests(rows):
    """Requests computed directly from the definition, in plain Python."""
    unique = {r[0]: r for r in rows}
    by_channel = {}
    for r in unique.values():
        by_channel.setdefault(r[1], []).append(r)
    out = {}
    for channel, msgs in by_channel.items():
        order = sorted(msgs, key=lambda m: (m[4], m[0]), reverse=True)  # newest first
        for i, m in enumerate(order):
            content = m[3] or ""
            if not content.startswith("!summarize "):
                continue
            arg = content.split()[1] if len(content.split()) > 1 else None
            if arg is None or not arg.isascii() or not arg.isdigit() or len(arg) > 10 or int(arg) > 2**31 - 1:
                continue
            n = int(arg)
            held = order[i:i + n] if n > 0 else []
            out[f"{channel}:{m[0]}"] = (m[2], n, [(h[2], h[3], h[4]) for h in held])
    return out


def random_history(seed: int, n: int = 400):
    # Made-up chat history for the test: invented channels, people and text.
    rnd = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for mid in range(1, n + 1):
        channel = "hot" if rnd.random() < 0.5 else rnd.choice(["c1", "c2", "c3"])
        # Coarse times so that equal timestamps occur, spread over several days.
        when = start + dt.timedelta(minutes=30 * rnd.randrange(0, 300))
        roll = rnd.random()
        if roll < 0.15:
            content = f"!summarize {rnd.choice([0, 1, 2, 5, 40, 1000])}"
        elif roll < 0.2:
            content = rnd.choice(["!summarize x", "!summarize", "!summarize -3"])
        elif roll < 0.25:
            content = None
        else:
            content = f"message {mid} about release planning"
        rows.append((mid, channel, f"user{rnd.randrange(5)}#000{rnd.randrange(9)}", content, when))
    rows += rows[: n // 10]  # repeated fetches
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_build_requests_matches_definition(spark, seed):
    rows = random_history(seed)
    requests, _ = hist.build_requests(messages(spark, rows))
    got = {r["request_id"]: (r["author"], r["n"], [(m["author"], m["content"], m["date"]) for m in r["chat"]])
           for r in requests.collect()}
    assert got == brute_requests(rows)


def test_number_history_matches_global_order(spark):
    rows = random_history(3)
    numbered = hist.number_history(messages(spark, rows)).collect()
    unique = {r[0]: r for r in rows}
    for channel in {r[1] for r in unique.values()}:
        expected = [m[0] for m in sorted((m for m in unique.values() if m[1] == channel), key=lambda m: (m[4], m[0]))]
        got = [r["message_id"] for r in sorted((r for r in numbered if r["channel"] == channel), key=lambda r: r["seq"])]
        assert got == expected
        assert sorted(r["seq"] for r in numbered if r["channel"] == channel) == list(range(1, len(expected) + 1))


def test_small_blocks_give_the_same_pairs(spark):
    rows = random_history(4)
    numbered = hist.number_history(messages(spark, rows))
    commands = hist.numbered_commands(numbered)
    a = {tuple(r) for r in hist.request_pairs(numbered, commands, block=3).select("request_id", "position", "message_id").collect()}
    b = {tuple(r) for r in hist.request_pairs(numbered, commands).select("request_id", "position", "message_id").collect()}
    assert a == b


def test_attach_history_edges(spark):
    # Invented messages: channel c holds three messages, then commands.
    rows = [(1, "c", "a#1", "hello there", ts("2024-01-01 09:00:00")),
            (2, "c", "b#2", "second", ts("2024-01-01 09:00:01")),
            (3, "c", "a#1", "!summarize 1", ts("2024-01-01 09:00:02")),
            (4, "c", "b#2", "!summarize 50", ts("2024-01-01 09:00:03")),
            (5, "c", "a#1", "!summarize 0", ts("2024-01-01 09:00:04"))]
    pairs = hist.attach_history(messages(spark, rows)).collect()
    got = sorted((r["request_id"], r["position"], r["message_id"]) for r in pairs)
    assert got == [("c:3", 1, 3), ("c:4", 1, 4), ("c:4", 2, 3), ("c:4", 3, 2), ("c:4", 4, 1)]


def test_last_n_ties_break_on_message_id(spark):
    same = ts("2024-01-01 09:00:00")
    rows = [(10, "c", "a", "x", same), (11, "c", "a", "y", same), (12, "c", "a", "z", ts("2024-01-01 08:00:00"))]
    got = [(r["position"], r["message_id"]) for r in
           hist.last_n_messages(messages(spark, rows + rows), 2).orderBy("position").collect()]
    assert got == [(1, 11), (2, 10)]


def test_oldest_first_reverses_the_chat(spark):
    rows = random_history(5, 150)
    newest, _ = hist.build_requests(messages(spark, rows))
    oldest, _ = hist.build_requests(messages(spark, rows), oldest_first=True)
    a = {r["request_id"]: [m["date"] for m in r["chat"]] for r in newest.collect()}
    b = {r["request_id"]: [m["date"] for m in r["chat"]][::-1] for r in oldest.collect()}
    assert a == b
