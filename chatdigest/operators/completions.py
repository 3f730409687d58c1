"""Completion-service responses: summary text, final outcomes, retries and tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.wire import extract_completion, add_token_usage
from ..session import materialize
from .summarize import FALLBACK_TEXT


def extract_completions(responses: DataFrame) -> DataFrame:
    """Rows whose body has a first choice with string text, that text stripped."""
    return (extract_completion(responses, "body").filter(F.col("text").isNotNull())
            .select("request_id", "attempt", "text", "finish_reason"))


def completion_outcomes(responses: DataFrame, fallback: str = FALLBACK_TEXT) -> DataFrame:
    """One final summary per request: its last attempt's text, else the fallback."""
    parsed = extract_completion(responses.select("request_id", "attempt", "body"), "body")
    final = F.max(F.struct("attempt", "text")).alias("final")
    grouped = parsed.groupBy("request_id").agg(F.count(F.lit(1)).alias("attempts"), final)
    ok = F.col("final.text").isNotNull()
    return grouped.select(
        "request_id", "attempts", F.col("final.attempt").alias("final_attempt"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("backend_error")).alias("status"),
        F.when(ok, F.col("final.text")).otherwise(F.lit(fallback)).alias("summary"))


def response_retry_stats(responses: DataFrame, workdir: str) -> DataFrame:
    """Daily health of the completion service.

    Each body is parsed once, into a narrow table under ``workdir`` that tells
    only whether the call gave a text.
    """
    parsed = extract_completion(responses.select("request_id", "attempt", "status", "body", "received_at"), "body")
    parsed = materialize(parsed.select("request_id", "attempt", "status", "received_at",
                                       F.col("text").isNotNull().alias("has_text")), workdir)
    day = F.to_date("received_at")
    daily = parsed.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("attempt") > 1, 1)).alias("retries"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("timeouts"),
        F.count(F.when(F.col("status").isNotNull() & (F.col("status") != 200), 1)).alias("errors"),
        F.count(F.when((F.col("status") == 200) & ~F.col("has_text"), 1)).alias("empty_choices"))
    final = (parsed.groupBy("request_id")
             .agg(F.max(F.struct("attempt", "received_at", "has_text")).alias("f"))
             .filter(~F.col("f.has_text"))
             .groupBy(F.to_date("f.received_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("failed_requests")))
    return (daily.join(final, "day", "left")
            .select("day", "calls", "retries", "timeouts", "errors", "empty_choices",
                    F.coalesce("failed_requests", F.lit(0)).cast("long").alias("failed_requests")))


def token_usage_by_day(responses: DataFrame) -> DataFrame:
    """Tokens used per day, from bodies that carry a usage object."""
    parsed = add_token_usage(responses.select("body", "received_at"), "body")
    return (parsed.filter(F.col("has_usage"))
            .groupBy(F.to_date("received_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.sum("prompt_tokens").alias("prompt_tokens"),
                 F.sum("completion_tokens").alias("completion_tokens"),
                 F.sum("total_tokens").alias("total_tokens")))


def summary_success_by_channel(usage: DataFrame, responses: DataFrame) -> DataFrame:
    """Per channel: stored requests that got a summary, a fallback or no call.

    A request's channel is that of its earliest-ingested document, preferring
    a copy with a channel when copies were ingested at the same instant.
    """
    requests = (usage.filter(F.col("request_id").isNotNull())
                .groupBy("request_id")
                .agg(F.min(F.struct("ingested_at", F.col("channel").isNull().alias("no_channel"),
                                    "channel")).alias("first"))
                .select("request_id", F.col("first.channel").alias("channel"))
                .filter(F.col("channel").isNotNull()))
    outcomes = completion_outcomes(responses).select("request_id", "status")
    joined = requests.join(outcomes, "request_id", "left").withColumn(
        "outcome", F.coalesce("status", F.lit("no_call")))
    return (joined.groupBy("channel").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("outcome") == "ok", 1)).alias("ok"),
        F.count(F.when(F.col("outcome") == "backend_error", 1)).alias("backend_error"),
        F.count(F.when(F.col("outcome") == "no_call", 1)).alias("no_call"))
        .withColumn("ok_rate", (F.col("ok") / F.col("requests")).cast("double")))


def request_funnel(commands: DataFrame, usage: DataFrame, responses: DataFrame) -> DataFrame:
    """Per UTC day of the command: commands, valid ones, those stored as
    requests, and stored requests that got a model summary or the fallback.

    ``commands`` are validated commands (message_id, channel, ts, valid).
    All joins are on request_id (channel and command message id), so each
    side is shuffled on an evenly spread key.
    """
    rid = F.concat(F.col("channel"), F.lit(":"), F.col("message_id").cast("string"))
    cmds = commands.select(rid.alias("request_id"), F.to_date("ts").alias("day"), "valid")
    stored = (usage.filter(F.col("request_id").isNotNull()).select("request_id").distinct()
              .withColumn("stored", F.lit(True)))
    outcome = completion_outcomes(responses).select("request_id", "status")
    joined = (cmds.join(stored, "request_id", "left").join(outcome, "request_id", "left")
              .withColumn("stored", F.coalesce("stored", F.lit(False))))
    kept = F.col("valid") & F.col("stored")
    return joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("commands"),
        F.count(F.when(F.col("valid"), 1)).alias("valid"),
        F.count(F.when(kept, 1)).alias("stored"),
        F.count(F.when(kept & (F.col("status") == "ok"), 1)).alias("summarized"),
        F.count(F.when(kept & (F.col("status") == "backend_error"), 1)).alias("fallback"))
