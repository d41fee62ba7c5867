"""Run data quality checks on ticker records and quarantine the rows that fail."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, concat_ws, count, expr, when

from quotemill.errors import RowCountError
from quotemill.functions.numbers import finite
from quotemill.sources.tables import read_tickers
from quotemill.storage.options import TICKER_NO_DICTIONARY_OPTIONS
from quotemill.storage.scratch import scratch_path

log = logging.getLogger(__name__)

# Maps each alias used in RULES to its source decimal column, which is parsed as a finite number.
_NUMERIC_COLUMNS = {
    "price": "last_price",
    "turnover": "quote_volume",
    "bid": "bid_price",
    "ask": "ask_price",
    "low": "low_price",
    "high": "high_price",
}

# A rule is violated when its condition is true. Missing and non-finite numbers are parsed as null,
# so comparisons against them never trigger a violation.
RULES = {
    "no_symbol": "symbol IS NULL OR trim(symbol) = ''",
    "bad_price": "price IS NULL OR price < 0",
    "bad_volume": "turnover IS NULL OR turnover < 0",
    "crossed_book": "bid > ask AND ask > 0",
    "inverted_range": "low > high",
    "outside_range": "low <= high AND price NOT BETWEEN low AND high",
    "reversed_window": "open_time > close_time",
    "count_mismatch": "first_id >= 0 AND trade_count != CAST(last_id AS decimal(20)) - first_id + 1",
}


def with_rule_violations(tickers: DataFrame) -> DataFrame:
    """Add `broken_rules`, a comma-separated list of the rules each row violates (empty if none)."""
    violations = concat_ws(
        ",", *(when(expr(condition), name) for name, condition in RULES.items())
    )
    parsed_df = tickers.withColumns(
        {name: finite(column) for name, column in _NUMERIC_COLUMNS.items()}
    )
    return parsed_df.select(*tickers.columns, violations.alias("broken_rules"))


def validate(tickers: DataFrame, output_path: str) -> tuple[DataFrame, DataFrame]:
    """Write `state=clean` and `state=quarantined` partitions to a new directory and return both.

    Both partitions are written in a single pass with no shuffle. Raises RowCountError if the
    output row count does not match the input.
    """
    state = when(col("broken_rules") == "", "clean").otherwise("quarantined")
    observation = Observation()
    validated_df = with_rule_violations(
        tickers.observe(observation, count("*").alias("n_rows"))
    ).withColumn("state", state)
    validated_df.write.options(**TICKER_NO_DICTIONARY_OPTIONS).partitionBy(
        "state"
    ).parquet(output_path)

    written_df = tickers.sparkSession.read.schema(validated_df.schema).parquet(
        output_path
    )
    input_count = observation.get["n_rows"]
    counts_by_state = dict(written_df.groupBy("state").count().collect())
    if sum(counts_by_state.values()) != input_count:
        raise RowCountError(
            f"{input_count} rows were validated, but {counts_by_state} are stored"
        )
    log.info("%d rows validated: %s", input_count, counts_by_state)
    clean_df = written_df.filter("state = 'clean'")
    quarantined_df = written_df.filter("state = 'quarantined'")
    return clean_df.drop("state", "broken_rules"), quarantined_df.drop("state")


def ticker_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the ticker history and return the quarantined rows with their rule violations."""
    _, quarantined_df = validate(
        read_tickers(spark, data_dir), scratch_path(spark, "validated")
    )
    return quarantined_df.select(
        "batch_id", "symbol", "close_time", "last_price", "broken_rules"
    )
