"""JSON and byte encodings used on the wire: request lines, topic values,
completion responses and reply records.

Values whose JSON type decides are parsed into Spark's VARIANT type, so the
acceptance rules (a string or integer channel, a string author, an array of
objects as chat) are checked on types rather than on text.  A VARIANT has a
size limit.  Chats are therefore read message by message into plain columns,
and a request may be as large as a text can be.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import is_blank, parse_log_timestamp, render_timestamp, strip_python_space

_JSON_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Reasons a request line or topic value cannot become a request, in the order
# they are tested.
LINE_REJECT_REASONS = ("empty", "not_json", "not_object", "no_channel", "no_author", "bad_chat")

_REQUEST = ("array<struct<channel variant, author variant, "
            "chat array<struct<author string, content string, date string>>, sealed string>>")
_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def _variant_of_single(text_sql: str) -> str:
    """SQL for an array holding the JSON value of ``text_sql`` and a hash of the text.

    Spark's JSON readers stop after the first value and ignore what follows.
    The text therefore stands in an array before its own hash.  Text that closes
    the array itself never gets to the hash, so only one complete JSON value
    gives an array of these two elements; see ``_sealed_value``.
    """
    return (f"try_variant_get(try_parse_json(concat('[', {text_sql}, ',\"', xxhash64({text_sql}), '\"]')), "
            "'$', 'array<variant>')")


def _sealed_value(array_sql: str, text_sql: str) -> str:
    """SQL for the value in an array of ``_variant_of_single``, else null."""
    return (f"CASE WHEN size({array_sql}) = 2 AND try_variant_get({array_sql}[1], '$', 'string') "
            f"= cast(xxhash64({text_sql}) AS string) THEN {array_sql}[0] END")


def _single_object(df, text_col: str, arr: str, v: str):
    """Add column ``v``: the VARIANT of ``text_col`` when it is one JSON object."""
    starts_object = F.col(text_col).rlike(r"^[ \t\r\n]*\{")
    return (df.withColumn(arr, F.expr(_variant_of_single(f"`{text_col}`")))
              .withColumn(v, F.when(starts_object, F.expr(_sealed_value(arr, f"`{text_col}`"))))
              .drop(arr))


def json_kind(variant_sql: str) -> str:
    """SQL for the JSON type name of a small variant value (STRING, BIGINT, ...)."""
    return f"schema_of_variant({variant_sql})"


def integer_text_sql(variant_sql: str, raw_sql: str, path: str) -> str:
    """SQL giving the decimal text of a JSON integer, else null.

    VARIANT normalizes ``12.0`` to a scale-0 decimal, so decimals are confirmed
    against the raw token, which keeps its fraction or exponent.
    """
    kind = json_kind(variant_sql)
    ints = ", ".join(f"'{t}'" for t in _JSON_INTEGER_TYPES)
    return (f"CASE WHEN {kind} IN ({ints}) THEN cast(variant_get({variant_sql}, '$', 'bigint') AS string) "
            f"WHEN {kind} LIKE 'DECIMAL(%,0)' AND get_json_object({raw_sql}, '{path}') RLIKE '^-?[0-9]+$' "
            f"THEN get_json_object({raw_sql}, '{path}') END")


def parse_request_json(df, text_col: str, prefix: str = "req_"):
    """Add the parsed request fields of a JSON text column to ``df``.

    Adds ``{prefix}reason`` (null when the text is a usable request, else the
    first failed rule of LINE_REJECT_REASONS) and, for usable texts,
    ``channel``, ``author`` and ``chat`` (array of author, content, date).
    A date that does not parse becomes null without rejecting the text.  Of a
    repeated key the last value counts.
    """
    t = f"`{text_col}`"
    v = f"{prefix}v"
    is_object = F.col(t).rlike(r"^[ \t\r\n]*\{")
    # As in _variant_of_single: only one complete object leaves the seal as second element.
    parsed = F.expr(f"from_json(concat('[', {t}, ',{{\"sealed\":\"', xxhash64({t}), '\"}}]'), '{_REQUEST}', {_STRICT_JSON})")
    # Inside transform the array has a name without becoming a column, so a large chat is not held twice.
    value = F.transform(F.array(parsed), lambda array: F.when(
        (F.size(array) == 2) & (F.get(array, 1)["sealed"] == F.xxhash64(t).cast("string")), F.get(array, 0)))[0]
    staged = df.withColumn(v, F.when(is_object, value))
    other = F.transform(F.array(F.expr(_variant_of_single(t))), lambda array: (F.size(array) == 2) & (
        F.try_variant_get(F.get(array, 1), "$", "string") == F.xxhash64(t).cast("string")))[0]
    staged = staged.withColumn(f"{prefix}other", F.when(~is_object, other))
    channel_v = f"{v}.channel"
    author_v = f"{v}.author"
    channel_text = (f"CASE WHEN {json_kind(channel_v)} = 'STRING' THEN variant_get({channel_v}, '$', 'string') "
                    f"ELSE {integer_text_sql(channel_v, t, '$.channel')} END")
    staged = (staged
              .withColumn(f"{prefix}channel", F.expr(f"CASE WHEN {v} IS NOT NULL THEN {channel_text} END"))
              .withColumn(f"{prefix}author", F.expr(
                  f"CASE WHEN {json_kind(author_v)} = 'STRING' THEN variant_get({author_v}, '$', 'string') END")))
    raw_chat = F.col(f"{v}.chat")
    bad_chat = raw_chat.isNull() | F.exists(raw_chat, lambda m: m.isNull())
    reason = (F.when(F.col(t).isNull() | is_blank(F.col(t)), F.lit("empty"))
              .when(F.col(f"{prefix}other"), F.lit("not_object"))
              .when(F.col(v).isNull(), F.lit("not_json"))
              .when(F.col(f"{prefix}channel").isNull(), F.lit("no_channel"))
              .when(F.col(f"{prefix}author").isNull(), F.lit("no_author"))
              .when(bad_chat, F.lit("bad_chat")))
    chat = F.transform(raw_chat, lambda m: F.struct(
        m["author"].alias("author"), m["content"].alias("content"),
        parse_log_timestamp(m["date"]).alias("date")))
    usable = reason.isNull()
    fields = F.struct(
        reason.alias(f"{prefix}reason"),
        F.when(usable, F.col(f"{prefix}channel")).alias("channel"),
        F.when(usable, F.col(f"{prefix}author")).alias("author"),
        F.when(usable, chat).alias("chat"))
    keep = [c for c in df.columns if c not in ("channel", "author", "chat")]
    return once_per_row(staged, keep, fields)


def once_per_row(df, keep: list[str], fields: Column):
    """Select ``keep`` plus the fields of the struct ``fields``, computed once per row.

    The fields come out of a generator (``inline`` of a one-element array).
    Catalyst does not push filters on generated columns below the generator,
    so a later filter such as ``reason IS NULL`` cannot be rewritten into a
    copy of the whole parsing expression evaluated again at the scan.
    """
    return df.select(*keep, F.inline(F.array(fields)))


def chat_with_text_dates(chat: Column) -> Column:
    """Chat array with each date rendered the way request logs write it; null elements stay null."""
    return F.transform(chat, lambda m: F.when(m.isNotNull(), F.struct(
        m["author"].alias("author"), m["content"].alias("content"),
        render_timestamp(m["date"]).alias("date"))))


def encode_request_json(channel: Column, author: Column, chat: Column, **extra: Column) -> Column:
    """A request as one JSON object text, nulls written as JSON null."""
    fields = [channel.alias("channel"), author.alias("author"),
              chat_with_text_dates(chat).alias("chat")]
    fields += [col.alias(name) for name, col in extra.items()]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def decode_utf8(value: Column) -> Column:
    """Binary as UTF-8 text; null when null or not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def extract_completion(df, body_col: str = "body"):
    """Add ``text`` and ``finish_reason`` parsed from a completion body column.

    ``text`` is the first choice's text, stripped as Python's strip() would,
    when the body is one JSON object whose ``choices`` array starts with an
    element holding a string ``text``; otherwise both are null.
    """
    arr = "cmp_arr"
    v = "cmp_v"
    first_text = f"variant_get({v}, '$.choices[0].text')"
    staged = _single_object(df, body_col, arr, v)
    raw_text = F.expr(f"CASE WHEN {json_kind(first_text)} = 'STRING' THEN variant_get({first_text}, '$', 'string') END")
    finish = F.expr(f"try_variant_get({v}, '$.choices[0].finish_reason', 'string')")
    fields = F.struct(strip_python_space(raw_text).alias("text"),
                      F.when(raw_text.isNotNull(), finish).alias("finish_reason"))
    return once_per_row(staged, [c for c in df.columns if c not in ("text", "finish_reason")], fields)


def add_token_usage(df, body_col: str = "body"):
    """Add ``has_usage`` and the integer token counts of a completion body."""
    b = f"`{body_col}`"
    arr = "tok_arr"
    v = "tok_v"
    staged = _single_object(df, body_col, arr, v)
    usage_v = f"variant_get({v}, '$.usage')"
    cols = [F.expr(f"coalesce({json_kind(usage_v)} LIKE 'OBJECT%', false)").alias("has_usage")]
    for field in ("prompt_tokens", "completion_tokens", "total_tokens"):
        fv = f"variant_get({v}, '$.usage.{field}')"
        cols.append(F.expr(f"coalesce(try_cast({integer_text_sql(fv, b, '$.usage.' + field)} AS bigint), 0)")
                    .alias(field))
    return once_per_row(staged, list(df.columns), F.struct(*cols))
