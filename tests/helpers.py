"""Small DataFrame builders for tests."""

from __future__ import annotations

import datetime as dt

from chatdigest import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A naive UTC datetime from ISO text (the test session runs in UTC)."""
    return dt.datetime.fromisoformat(text)


def messages(spark, rows):
    """chat_messages rows: (message_id, channel, author, content, ts[, fetched_at])."""
    full = [(r + (r[4],)) if len(r) == 5 else r for r in rows]
    return spark.createDataFrame(full, schemas.CHAT_MESSAGES)


def lines(spark, texts, path="/logs/requests-2024-01-01.jsonl"):
    return spark.createDataFrame([(path, i + 1, t) for i, t in enumerate(texts)], schemas.REQUEST_LINES)
