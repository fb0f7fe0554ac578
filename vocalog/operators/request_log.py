"""Queries over the request log of a description run. The log may contain duplicate entries for a request."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    lower,
    struct,
    transform,
    when,
    window,
)

from vocalog.functions import text
from vocalog.functions.numbers import integer_divide
from vocalog.operators.ranking import with_position

MAX_ATTEMPTS = 5


def _is_successful_response() -> Column:
    return (col("status") == "ok") & isnotnull("reply")


def extract_description() -> Column:
    """Return a request's reply, stripping the prompt that local models echo at the start."""
    reply = col("reply")
    return when(
        col("backend") == "local", text.strip_echoed_prompt(reply, col("prompt"))
    ).otherwise(reply)


def filter_successful_responses(log_df: DataFrame) -> DataFrame:
    return log_df.filter(_is_successful_response())


def with_logged_responses(
    df: DataFrame, log_df: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Add `text_description` (the earliest successful response), `n_requests` and `state` to each row."""
    response = when(
        _is_successful_response(),
        struct("sent_at", "request_id", extract_description().alias("text")),
    )
    requests_df = log_df.select(
        "utt_id", "request_id", "attempt", response.alias("answer")
    ).distinct()
    per_utterance_df = requests_df.groupBy("utt_id").agg(
        count("*").alias("_requests"),
        F.max("attempt").alias("_attempts"),
        F.min("answer")["text"].alias("_text"),
    )
    state = when(isnotnull("_text"), "done").when(
        col("_attempts") >= max_attempts, "failed"
    )
    output_columns = {
        "state": state.otherwise("pending"),
        "n_requests": coalesce("_requests", lit(0)),
        "text_description": col("_text"),
    }
    return (
        df.join(per_utterance_df, "utt_id", "left")
        .withColumns(output_columns)
        .drop("_requests", "_attempts", "_text")
    )


def compute_chunk_progress(
    df: DataFrame, log_df: DataFrame, by: Sequence[str], chunk_size: int = 1000
) -> DataFrame:
    """Split each group into chunks ordered by `utt_id` and count each chunk's rows with a successful response."""
    completed_df = (
        filter_successful_responses(log_df)
        .select("utt_id")
        .distinct()
        .withColumn("done", lit(True))
    )
    numbered_df = with_position(df.select(*by, "utt_id"), by, ["utt_id"])
    return (
        numbered_df.join(completed_df, "utt_id", "left")
        .groupBy(*by, integer_divide(col("position"), chunk_size).alias("chunk_no"))
        .agg(
            F.min("utt_id").alias("first_utt_id"),
            F.max("utt_id").alias("last_utt_id"),
            count("*").alias("n_rows"),
            count("done").alias("n_done"),
        )
        .withColumn("finished", col("n_done") == col("n_rows"))
    )


def audit_keywords(log_df: DataFrame) -> DataFrame:
    """For each keyword quoted in the prompts, compute the share of successful responses that mention it."""

    def check_keyword(keyword: Column) -> Column:
        return struct(
            keyword.alias("keyword"),
            text.contains_keyword(col("lowered"), lower(keyword)).alias("mentioned"),
        )

    responses_df = filter_successful_responses(log_df).withColumn(
        "lowered", lower(extract_description())
    )
    checks = transform(text.extract_quoted_keywords("prompt"), check_keyword)
    checks_df = responses_df.select("request_id", checks.alias("checks")).distinct()
    return (
        checks_df.select(inline("checks"))
        .groupBy("keyword")
        .agg(count("*").alias("n_requests"), count_if("mentioned").alias("n_mentioned"))
        .withColumn("share", col("n_mentioned") / col("n_requests"))
    )


def compute_hourly_health(
    requests_df: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Aggregate requests, retries, failures and latency per hour and backend. Expects a deduplicated log or stream."""
    is_ok = col("status") == "ok"
    attempt = col("attempt")
    metrics_df = requests_df.groupBy(window("sent_at", "1 hour"), "backend").agg(
        count("*").alias("n_requests"),
        count_if(is_ok).alias("n_ok"),
        count_if(attempt > 1).alias("n_retries"),
        count_if((attempt >= max_attempts) & ~is_ok).alias("n_given_up"),
        avg("latency_ms").alias("mean_latency_ms"),
    )
    return metrics_df.select(col("window.start").alias("hour_start"), "*").drop(
        "window"
    )
