"""Request log lines and request topic records: parsing, rejects, encoding,
transcripts and prompts."""

from __future__ import annotations

import socket

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text as tx
from ..functions.wire import decode_utf8, encode_request_json, parse_request_json

SCHEMA_VERSION = "1"
DEFAULT_STREAM = ("logs", "chat.requests", "default")
DEFAULT_BUDGET = 3000


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``reason`` (null for usable lines), ``channel``, ``author`` and ``chat``.

    A line is usable when it is one JSON object whose channel is a string or
    an integer (kept as decimal text), whose author is a string and whose chat
    is an array of objects without null elements.  Unknown fields are ignored
    and a date that does not parse is kept as null.
    """
    return parse_request_json(lines, line_col, prefix="line_").withColumnRenamed("line_reason", "reason")


def parse_request_lines(lines: DataFrame) -> DataFrame:
    """Typed requests of the usable lines: source_path, line_no, channel, author, chat."""
    return (parse_lines(lines).filter(F.col("reason").isNull())
            .select("source_path", "line_no", "channel", "author", "chat"))


def project_request(parsed: DataFrame) -> DataFrame:
    """The request fields of parsed records or lines: channel, author, chat."""
    return parsed.select("channel", "author", "chat")


def request_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot become requests, each with the first rule it fails."""
    return (parse_lines(lines).filter(F.col("reason").isNotNull())
            .select("source_path", "line_no", "reason"))


def request_log_lines(requests: DataFrame) -> DataFrame:
    """Encode parsed requests back into request log lines (JSON objects)."""
    return requests.select("source_path", "line_no",
                           encode_request_json(F.col("channel"), F.col("author"), F.col("chat")).alias("json"))


def decode_request_records(records: DataFrame) -> DataFrame:
    """Decode request topic records into requests, with a reason for unusable ones.

    Reasons: ``empty`` (null or zero bytes), ``bad_utf8``, then the request
    line rules applied to the decoded text.  Envelope fields added at ingest
    are ignored.
    """
    text = decode_utf8(F.col("value"))
    staged = records.withColumn("value_text", text)
    parsed = parse_request_json(staged, "value_text", prefix="rec_")
    reason = (F.when(F.col("value").isNull() | (F.length(F.col("value")) == 0), F.lit("empty"))
              .when(F.col("value_text").isNull(), F.lit("bad_utf8"))
              .otherwise(F.col("rec_reason")))
    return parsed.withColumn("reason", reason).drop("rec_reason")


def render_message_lines(requests: DataFrame, keys=("source_path", "line_no")) -> DataFrame:
    """One transcript line per chat element: ``[date]author: content``."""
    return (requests.select(*keys, F.posexplode("chat").alias("pos", "message"))
            .select(*keys, (F.col("pos") + 1).cast("int").alias("position"),
                    F.coalesce(tx.message_line(F.col("message")),
                               F.lit("[None]None: None")).alias("line")))


def build_prompts(requests: DataFrame, budget: int = DEFAULT_BUDGET, keys=("source_path", "line_no")) -> DataFrame:
    """The model prompt of each request, its length in characters and whether
    it exceeds the budget."""
    prompt = tx.build_prompt(F.col("chat"))
    return (requests.select(*keys, prompt.alias("prompt"))
            .withColumn("chars", F.length("prompt"))
            .withColumn("over_budget", F.col("chars") > F.lit(budget)))


def add_ingest_envelope(requests: DataFrame, clock: Column | None = None,
                        host: tuple[str, str] | None = None,
                        stream: tuple[str, str, str] = DEFAULT_STREAM,
                        schema_version: str = SCHEMA_VERSION,
                        request_id: Column | None = None) -> DataFrame:
    """Turn parsed request lines into usage documents.

    Adds the ingest time (``clock``, default the current time), its UTC date,
    the raw line, the source path, the ingesting host, the schema version and
    the stream labels.  ``request_id`` defaults to the id a request line may
    carry, else null.
    """
    if host is None:
        name = socket.gethostname()
        host = (name, None)
    clock = clock if clock is not None else F.current_timestamp()
    rid = request_id if request_id is not None else F.lit(None).cast("string")
    return requests.select(
        rid.alias("request_id"), "channel", "author", "chat",
        clock.alias("ingested_at"),
        F.to_date(clock).alias("ingest_date"),
        F.col("line").alias("raw"), "source_path",
        F.lit(schema_version).alias("schema_version"),
        F.struct(F.lit(host[0]).cast("string").alias("name"), F.lit(host[1]).cast("string").alias("ip")).alias("host"),
        F.struct(F.lit(stream[0]).alias("type"), F.lit(stream[1]).alias("dataset"),
                 F.lit(stream[2]).alias("namespace")).alias("stream"),
        "line_no",
    )


def request_id_from_line() -> Column:
    """The request_id a request log line carries, if any."""
    return F.get_json_object(F.col("line"), "$.request_id")


def ingest_summary(usage: DataFrame) -> DataFrame:
    """The per-line view of ingested documents: size of chat and first date."""
    return usage.select("source_path", "line_no", "channel", "author",
                        F.size("chat").alias("n_messages"),
                        F.try_element_at("chat", F.lit(1))["date"].alias("first_date"),
                        "raw")
