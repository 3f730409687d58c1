"""Summaries: the deterministic extractive method and language-model backends.

Extractive method (after Luhn, 1958, "The Automatic Creation of Literature
Abstracts"): a message's words are its distinct lower-cased runs of four or
more letters; a word's weight is the number of the request's messages that
contain it; a message with words scores floor(1000 * sum(weights) / words).
The two best messages, ties to the later date (nulls last) and then the lower
array position, are joined oldest first.  Everything runs as DataFrame
operations: word weights are a window count per (request, word), scores a sum
per message, and the best two per request come from a row_number filter.
"""

from __future__ import annotations

import itertools
import json
import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import build_prompt, words
from ..functions.wire import extract_completion

FALLBACK_TEXT = "Too many messages were requested, please try a smaller number."

# Sampling parameters of the summary call.
DEFAULT_PARAMS = {
    "temperature": 0.7,
    "max_tokens": 256,
    "top_p": 1,
    "frequency_penalty": 0,
    "presence_penalty": 0,
}


def extractive_summaries(requests: DataFrame, keys: list[str], chat_col: str = "chat",
                         picks: int = 2, keep: list[str] | None = None) -> DataFrame:
    """(keys..., *keep, summary) for every row of ``requests`` (keys must be unique).

    The requests are shuffled by key once; word weights, scores and the best
    ``picks`` are then all computed within that partitioning, since a request's
    chat fits in one row.  The final join takes the picked contents from the
    request's own chat.
    """
    keep = keep or []
    requests = requests.select(*keys, *keep, chat_col).repartition(*keys)
    msgs = (requests.select(*keys, F.posexplode(chat_col).alias("pos", "m"))
            .select(*keys, "pos", F.col("m.date").alias("date"), F.col("m.content").alias("content")))
    occurrences = msgs.select(*keys, "pos", "date", F.explode(words(F.col("content"))).alias("word"))
    weighted = occurrences.withColumn(
        "weight", F.count(F.lit(1)).over(Window.partitionBy(*keys, "word")))
    scores = (weighted.groupBy(*keys, "pos", "date")
              .agg(F.sum("weight").alias("total"), F.count(F.lit(1)).alias("n_words"))
              .withColumn("score", F.expr("(1000 * total) div n_words")))
    order = Window.partitionBy(*keys).orderBy(
        F.col("score").desc(), F.col("date").desc_nulls_last(), F.col("pos"))
    # Output order is the reverse of the tie order (date desc nulls last,
    # position asc): oldest first, null dates first, then the higher position.
    out_key = F.struct(
        F.coalesce(F.unix_micros("date"), F.lit(-(2 ** 63)).cast("long")).alias("d"),
        (-F.col("pos")).alias("p"), F.col("pos").alias("pos"))
    winners = (scores.withColumn("pick", F.row_number().over(order))
               .filter(F.col("pick") <= picks)
               .groupBy(*keys).agg(F.sort_array(F.collect_list(out_key)).alias("winners")))
    chat = F.col(chat_col)
    summary = F.array_join(F.transform(
        "winners", lambda w: F.element_at(chat, w["pos"] + 1)["content"]), "\n")
    return (requests.join(winners, keys, "left")
            .select(*keys, *keep, F.coalesce(summary, F.lit("")).alias("summary")))


# ---------------------------------------------------------------------------
# Language-model backends
# ---------------------------------------------------------------------------

class CompletionClient:
    """What a backend client does: turn prompts into completion response bodies.

    ``complete`` returns one item per prompt: a response body (JSON text in the
    completion-API shape ``{"choices": [{"text", ...}], "usage": {...}}``) or an
    exception instance for a failed call.
    """

    def complete(self, prompts: list[str], params: dict) -> list:
        raise NotImplementedError


@dataclass
class Backend:
    """A picklable factory for clients, created once per task on executors."""

    factory: Callable[[], CompletionClient]
    params: dict = field(default_factory=lambda: dict(DEFAULT_PARAMS))
    max_attempts: int = 3
    retry_wait_seconds: float = 1.0
    batch_size: int = 16


_LINE = re.compile(r"^\[[^\]]*\][^:]*: (.*)$")
_WORD = re.compile(r"[^\W\d_]{4,}")


class LocalExtractiveClient(CompletionClient):
    """Offline stand-in for a hosted model: answers each prompt with its two
    transcript lines whose words are most shared, in the completion-API shape.

    Deterministic, so pipelines can be run and compared without a model.  An
    answer ends at ``max_tokens``, a token taken as four characters.
    """

    def complete(self, prompts: list[str], params: dict) -> list:
        return [self._one(p, 4 * params["max_tokens"]) for p in prompts]

    @staticmethod
    def _one(prompt: str, max_chars: int) -> str:
        body = prompt[: -len("\nTl;Dr:")] if prompt.endswith("\nTl;Dr:") else prompt
        lines = body.split("\n") if body else []
        contents = []
        for line in lines:
            m = _LINE.match(line)
            contents.append(m.group(1) if m else line)
        bags = [set(w.lower() for w in _WORD.findall(c)) for c in contents]
        weight: dict[str, int] = {}
        for bag in bags:
            for w in bag:
                weight[w] = weight.get(w, 0) + 1
        scored = [((1000 * sum(weight[w] for w in bag)) // len(bag), -i, i)
                  for i, bag in enumerate(bags) if bag]
        best = sorted(scored, reverse=True)[:2]
        text = "\n".join(contents[i] for _, _, i in sorted(best, key=lambda s: -s[2]))
        finish = "length" if len(text) > max_chars else "stop"
        text = text[:max_chars]
        return json.dumps({"choices": [{"text": "\n\n" + text, "index": 0, "finish_reason": finish}],
                           "usage": {"prompt_tokens": len(prompt.split()),
                                     "completion_tokens": len(text.split()),
                                     "total_tokens": len(prompt.split()) + len(text.split())}})


def local_backend() -> Backend:
    return Backend(factory=LocalExtractiveClient)


_RESPONSE_SCHEMA = T.StructType([
    T.StructField("call_key", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("call_status", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])


def _call_model(backend: Backend, keep: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = backend.factory()
        names = [f.name for f in _RESPONSE_SCHEMA.fields]
        for pdf in batches:
            keys = pdf["call_key"].tolist()
            prompts = pdf["prompt"].tolist()
            skip = pdf["skip"].tolist()
            out = []
            for start in range(0, len(prompts), backend.batch_size):
                idx = list(range(start, min(start + backend.batch_size, len(prompts))))
                todo = [i for i in idx if not skip[i]]
                results = {i: None for i in todo}
                errors = {i: None for i in todo}
                attempts = {i: 0 for i in todo}
                pending = list(todo)
                while pending:
                    try:
                        answers = client.complete([prompts[i] for i in pending], backend.params)
                    except Exception as exc:  # the whole call failed: every prompt in it failed
                        answers = [exc] * len(pending)
                    retry = []
                    for i, answer in zip(pending, answers):
                        attempts[i] += 1
                        if isinstance(answer, Exception):
                            errors[i] = f"{type(answer).__name__}: {answer}"
                            if attempts[i] < backend.max_attempts:
                                retry.append(i)
                        else:
                            results[i], errors[i] = answer, None
                    pending = retry
                    if pending:
                        time.sleep(backend.retry_wait_seconds)
                for i in idx:
                    if skip[i]:
                        out.append((keys[i], 0, "too_long", None, None))
                    elif results[i] is not None:
                        out.append((keys[i], attempts[i], "called", results[i], None))
                    else:
                        out.append((keys[i], attempts[i], "failed", None, errors[i]))
            frame = pd.DataFrame(out, columns=names)
            for col in keep:
                frame[col] = pdf[col].to_numpy()
            yield frame
    return run


def summarize(prompts: DataFrame, key: str, backend: Backend, budget: int | None = None,
              partitions: int | None = None, keep: list[str] | None = None) -> DataFrame:
    """One model call per prompt: (key, *keep, call_status, attempts, body, error).

    ``prompts`` has a unique ``key`` column and a ``prompt`` column; ``keep``
    columns ride along unchanged, so callers need no join back to their
    input.  Prompts longer than ``budget`` characters are not sent
    (call_status ``too_long``).  Calls run in ``mapInPandas`` with one client
    per task; ``partitions`` bounds how many tasks, and so how many clients,
    call the service at once.  Retryable failures are retried up to
    ``backend.max_attempts`` times.  Model calls are paid side effects: write
    the result out before using it in more than one action.
    """
    keep = list(keep or [])
    ship_by_value()
    skip = (F.length("prompt") > F.lit(budget)) if budget is not None else F.lit(False)
    calls = prompts.select(F.col(key).cast("string").alias("call_key"), "prompt", skip.alias("skip"), *keep)
    if partitions:
        calls = calls.repartition(partitions, "call_key")
    schema = T.StructType(_RESPONSE_SCHEMA.fields + [calls.schema[c] for c in keep])
    return (calls.mapInPandas(_call_model(backend, keep), schema)
            .withColumnRenamed("call_key", key))


def summarize_with_fallback(prompts: DataFrame, key: str, backend: Backend, budget: int | None = None,
                            fallback: str = FALLBACK_TEXT, partitions: int | None = None,
                            keep: list[str] | None = None) -> DataFrame:
    """Model summaries with a fixed fallback text when a call does not succeed.

    Returns (key, *keep, summary, status, attempts, body, error) with status
    ``ok``, ``too_long`` or ``backend_error``.  A failure of one request never
    affects another.
    """
    keep = list(keep or [])
    responses = extract_completion(summarize(prompts, key, backend, budget, partitions, keep), "body")
    status = (F.when(F.col("call_status") == "too_long", F.lit("too_long"))
              .when(F.col("text").isNotNull(), F.lit("ok"))
              .otherwise(F.lit("backend_error")))
    return responses.select(
        key, *keep, "attempts", "body", "error", status.alias("status"),
        F.when(F.col("text").isNotNull(), F.col("text")).otherwise(F.lit(fallback)).alias("summary"))


def ship_by_value() -> None:
    """Send this module's code to Python workers with the task.

    Executors then need only PySpark and pandas, not an installed copy of this
    package, to run the model call loop and the built-in backend.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def prompts_of(requests: DataFrame, key: str, keep: list[str] | None = None) -> DataFrame:
    """(key, *keep, prompt) for requests with a chat column."""
    return requests.select(key, *(keep or []), build_prompt(F.col("chat")).alias("prompt"))


def chunked_summaries(requests: DataFrame, key: str, backend: Backend, budget: int,
                      workdir: str, fallback: str = FALLBACK_TEXT) -> DataFrame:
    """Summaries of histories too long for one prompt.

    The first round splits each request's transcript lines into consecutive
    chunks whose prompts fit ``budget`` characters (a text longer than half a
    chunk is cut into pieces, all of which are summarized) and summarizes
    every chunk.  Each later round treats the previous summaries as lines,
    cut the same way, so no prompt ever exceeds the budget.  A request
    is finished when its chunks fit into one prompt, whose summary is the
    result.  Every round is written under ``workdir`` before the next starts,
    so no model call is made twice and the plan never grows.  Returns
    (key, rounds, status, summary); status is ``ok``, ``backend_error``, or
    ``too_long`` when a round's summaries are together no shorter than the text
    they summarize, so that more rounds would not help.
    """
    from ..functions.text import SUMMARY_CUE, format_message_lines

    piece = max(1, (budget - len(SUMMARY_CUE)) // 2)

    def split_long(items: DataFrame) -> DataFrame:
        # Texts longer than a piece are cut into consecutive pieces, all kept.
        parts = F.greatest(F.ceil(F.length("text") / F.lit(piece)).cast("int"), F.lit(1))
        return (items.select("k", "idx", "text", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
                .select("k", (F.col("idx") * F.lit(1 << 20) + F.col("part")).cast("long").alias("idx"),
                        F.substring("text", F.col("part") * piece + 1, piece).alias("text")))

    lines = requests.select(F.col(key).alias("k"), F.posexplode(format_message_lines(F.col("chat"))).alias("idx", "text"))
    items = split_long(lines.select("k", F.col("idx").cast("long").alias("idx"), "text"))
    items = items.unionByName(  # requests with an empty chat still get one (empty) chunk
        requests.filter(F.size("chat") == 0).select(F.col(key).alias("k"), F.lit(0).cast("long").alias("idx"),
                                                    F.lit("").alias("text")))
    items = materialize_to(items, f"{workdir}/round-0")
    finished = []
    for rnd in itertools.count(1):
        before = Window.partitionBy("k").orderBy("idx").rowsBetween(Window.unboundedPreceding, -1)
        chunked = items.withColumn(
            "chunk", F.floor(F.coalesce(F.sum(F.length("text") + 1).over(before), F.lit(0)) / F.lit(piece)))
        chunks = (chunked.groupBy("k", "chunk")
                  .agg(F.sort_array(F.collect_list(F.struct("idx", "text"))).alias("xs"))
                  .select("k", "chunk", F.concat(F.array_join(F.transform("xs", lambda x: x["text"]), "\n"),
                                                 F.lit(SUMMARY_CUE)).alias("prompt")))
        counts = chunks.groupBy("k").agg(F.count(F.lit(1)).alias("chunks"))
        calls = chunks.join(counts, "k").withColumn(
            "call_key", F.concat_ws("#", "k", F.col("chunk").cast("string")))
        answered = materialize_to(
            summarize_with_fallback(calls.select("call_key", "prompt", "k", "chunk", "chunks"), "call_key",
                                    backend, fallback=fallback, keep=["k", "chunk", "chunks"]),
            f"{workdir}/round-{rnd}")
        done = (answered.filter(F.col("chunks") == 1)
                .select("k", F.lit(rnd).alias("rounds"), "status", "summary"))
        failed = (answered.filter((F.col("chunks") > 1) & (F.col("status") != "ok"))
                  .groupBy("k").agg(F.lit(rnd).alias("rounds"))
                  .select("k", "rounds", F.lit("backend_error").alias("status"), F.lit(fallback).alias("summary")))
        open_ = answered.filter(F.col("chunks") > 1).join(failed.select("k"), "k", "left_anti")
        before_size = items.groupBy("k").agg(F.sum(F.length("text")).alias("before"))
        stuck = (open_.groupBy("k").agg(F.sum(F.length("summary")).alias("after")).join(before_size, "k")
                 .filter(F.col("after") >= F.col("before"))
                 .select("k", F.lit(rnd).alias("rounds"), F.lit("too_long").alias("status"),
                         F.lit(fallback).alias("summary")))
        finished += [done, failed, stuck]
        items = split_long(open_.join(stuck.select("k"), "k", "left_anti")
                           .select("k", F.col("chunk").cast("long").alias("idx"), F.col("summary").alias("text")))
        items = materialize_to(items, f"{workdir}/items-{rnd}")
        if items.isEmpty():
            break
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return result.withColumnRenamed("k", key)


def materialize_to(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
