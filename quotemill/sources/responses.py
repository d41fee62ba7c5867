"""The fetch log: one row per request attempt, unordered and possibly with duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, min_by, when

from quotemill.functions.payloads import ACCEPTED, is_json, payload_status


def deduplicate_attempts(responses_df: DataFrame) -> DataFrame:
    """Return one row per attempt, replacing the body with an `is_success` flag.

    Success means HTTP 200 with any valid JSON, which is the condition that stops a request's retries.
    """
    is_success = (expr("http_status <=> 200") & is_json("body")).alias("is_success")
    return responses_df.select(
        "request_id", "attempt", "run_id", "sent_at", "http_status", is_success
    ).distinct()


def get_request_outcomes(responses_df: DataFrame) -> DataFrame:
    """Return one row per request, based on its first successful attempt.

    `status` is `accepted`, `unanswered`, or the reason the response contains no tickers.
    `accepted_json` is null and `n_records` is 0 unless the response is accepted. Bodies are validated
    before the aggregation to avoid shuffling those of failed attempts.
    """
    attempts_df = (
        responses_df.withColumn(
            "status", when(expr("http_status = 200"), payload_status("body"))
        )
        .withColumn(
            "status",
            expr("IF(status NOT IN ('unreadable', 'bad_json'), status, 'unanswered')"),
        )
        .withColumn("accepted_json", when(col("status") == ACCEPTED, col("body")))
        .withColumn("n_records", expr("coalesce(json_array_length(accepted_json), 0)"))
    )
    sort_key = expr("struct(status = 'unanswered', attempt)")
    columns = ("run_id", "status", "accepted_json", "n_records")
    return attempts_df.groupBy("request_id").agg(
        *(min_by(column, sort_key).alias(column) for column in columns)
    )
