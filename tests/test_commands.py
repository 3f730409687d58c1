"""Command recognition, argument extraction and validation."""

import pytest

from chatdigest.operators import history as hist

from .helpers import messages, ts

# Invented chat messages for the test; the author and channel ids are made up.
CASES = [
    ("!summarize 5", True, "5", True, 5, None),
    ("!summarize  5 ", True, "5", True, 5, None),
    ("!summarize 007", True, "007", True, 7, None),
    ("!summarize 0", True, "0", True, 0, None),
    ("!summarize 3 please", True, "3", True, 3, None),
    ("!summarize 4", True, "4", True, 4, None),
    ("!summarize\n2", True, "2", True, 2, None),
    ("!summarize", True, None, False, None, "missing"),
    ("!summarize   ", True, None, False, None, "missing"),
    ("!summarize -1", True, "-1", False, None, "not_digits"),
    ("!summarize +1", True, "+1", False, None, "not_digits"),
    ("!summarize 2.5", True, "2.5", False, None, "not_digits"),
    ("!summarize x", True, "x", False, None, "not_digits"),
    ("!summarize ٣", True, "٣", False, None, "not_digits"),
    ("!summarize ３", True, "３", False, None, "not_digits"),
    ("!summarize 99999999999999999999", True, "99999999999999999999", False, None, "too_large"),
    ("!summarize 2147483647", True, "2147483647", True, 2147483647, None),
    ("!summarize 2147483648", True, "2147483648", False, None, "too_large"),
    ("!summarize 0000000001", True, "0000000001", True, 1, None),
    ("!summarize 00000000001", True, "00000000001", False, None, "too_large"),
    ("!summarizer 3", False, None, None, None, None),
    ("say !summarize 3", False, None, None, None, None),
    ("!Summarize 3", False, None, None, None, None),
    (" !summarize 3", False, None, None, None, None),
    (None, False, None, None, None, None),
    ("", False, None, None, None, None),
]


@pytest.fixture(scope="module")
def validated(spark):
    rows = [(i + 1, "900000000000000001", "ada#0001", c[0], ts("2024-01-01 09:00:00")) for i, c in enumerate(CASES)]
    # Every row twice: copies of a fetch must count once.
    df = messages(spark, rows + rows)
    return {r["message_id"]: r for r in hist.validate_count(hist.filter_commands(df)).collect()}


@pytest.mark.parametrize("idx", range(len(CASES)))
def test_command_rules(validated, idx):
    content, is_cmd, arg, valid, n, reason = CASES[idx]
    row = validated.get(idx + 1)
    if not is_cmd:
        assert row is None
        return
    assert row is not None
    assert (row["argument"], row["valid"], row["n"], row["reason"]) == (arg, valid, n, reason)


def test_copies_count_once(validated):
    assert len(validated) == sum(1 for c in CASES if c[1])


def test_rejections_cover_invalid_only(spark):
    rows = [(1, "c1", "a#0001", "!summarize 0", ts("2024-01-01 09:00:00")),
            (2, "c1", "a#0001", "!summarize x", ts("2024-01-01 09:00:01")),
            (3, "c2", "b#0002", "!summarize", ts("2024-01-01 09:00:02"))]
    out = hist.reject_invalid(hist.validate_count(hist.filter_commands(messages(spark, rows))), "enter a number")
    assert sorted((r["channel"], r["message_id"], r["text"]) for r in out.collect()) == [
        ("c1", 2, "enter a number"), ("c2", 3, "enter a number")]


def test_optional_bound_on_the_count(spark):
    rows = [(1, "c", "a#1", "!summarize 10", ts("2024-01-01 09:00:00")),
            (2, "c", "a#1", "!summarize 11", ts("2024-01-01 09:00:01"))]
    got = {r["message_id"]: (r["valid"], r["n"], r["reason"])
           for r in hist.validate_count(hist.filter_commands(messages(spark, rows)), max_n=10).collect()}
    assert got == {1: (True, 10, None), 2: (False, None, "too_large")}
