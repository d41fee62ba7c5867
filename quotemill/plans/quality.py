"""Data quality reports for the ticker history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    isnull,
    lead,
    least,
    lit,
    percentile,
    shiftright,
    size,
    sort_array,
    struct,
    trim,
    try_divide,
    unix_millis,
    upper,
    when,
)

from quotemill.functions.clock import HOUR_MS
from quotemill.functions.numbers import finite, is_finite, number
from quotemill.functions.structs import explode_rows, alias_columns
from quotemill.functions.windows import batch_window
from quotemill.operators.joins import lookup_join
from quotemill.operators.prices import IS_READING, get_price_points
from quotemill.operators.quantiles import compute_exact_percentiles
from quotemill.operators.ranking import partition_by_range, with_running_totals
from quotemill.operators.snapshots import filter_snapshots
from quotemill.operators.timeline import with_lag_lead
from quotemill.schema import DECIMAL_COLUMNS
from quotemill.sources.tables import read_pairs, read_tickers
from quotemill.storage.scratch import materialize

_PROFILE_COUNT_COLUMNS = (
    "n_null",
    "n_blank",
    "n_unparsable",
    "n_nonfinite",
    "n_negative",
    "n_zero",
    "n_positive",
)


def profile_decimals(tickers: DataFrame) -> DataFrame:
    """Count values by category and compute the finite min and max, per batch and decimal field."""
    text, value = col("text"), col("value")
    non_numeric_category = (
        when(text.isNull(), "n_null")
        .when(trim(text) == "", "n_blank")
        .otherwise("n_unparsable")
    )
    category = (
        when(value.isNull(), non_numeric_category)
        .when(~is_finite("value"), "n_nonfinite")
        .when(value < 0, "n_negative")
        .when(value == 0, "n_zero")
        .otherwise("n_positive")
    )
    category_stats = (
        tickers.unpivot("batch_id", list(DECIMAL_COLUMNS), "field_name", "text")
        .withColumn("value", number("text"))
        .groupBy("batch_id", "field_name", category.alias("sort"))
        .agg(
            count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high")
        )
    )
    return category_stats.groupBy("batch_id", "field_name").agg(
        *(
            F.sum(when(col("sort") == name, col("n")).otherwise(0)).alias(name)
            for name in _PROFILE_COUNT_COLUMNS
        ),
        F.min(when(is_finite("low"), col("low"))).alias("min_value"),
        F.max(when(is_finite("high"), col("high"))).alias("max_value"),
    )


def deduplicate_readings(tickers: DataFrame) -> DataFrame:
    """Deduplicate by symbol and close time, keeping the first ingested row and flagging conflicting duplicates."""
    retained_columns = ("batch_id", "timestamp_ingestion", "last_price", "quote_volume")
    nulls_last_key = struct(
        *(field for column in retained_columns for field in (isnull(column), column))
    )
    metrics = struct("last_price", "quote_volume")
    return (
        tickers.filter(IS_READING)
        .groupBy("symbol", "close_time")
        .agg(
            *(
                F.min(nulls_last_key)[column].alias(column)
                for column in retained_columns
            ),
            count("*").alias("n_copies"),
            # collect_set avoids a second shuffle, and the set's size is bounded by the batch schedule.
            size(collect_set("batch_id")).cast("bigint").alias("n_batches"),
            (F.min(metrics) != F.max(metrics)).alias("conflicting"),
        )
    )


def check_snapshot_completeness(tickers: DataFrame, lookback: int = 24) -> DataFrame:
    """Assign each snapshot a `status`: doubled, short, unpriced or ok.

    A snapshot is "short" if its symbol count is below 80% of the median over the previous
    `lookback` snapshots, and "doubled" if it has more than one ingestion timestamp.
    """
    status = (
        when(col("n_writes") > 1, "doubled")
        .when(5 * col("n_symbols") < 4 * col("expected_symbols"), "short")
        .when(col("n_priced") == 0, "unpriced")
        .otherwise("ok")
    )
    return (
        filter_snapshots(tickers)
        .groupBy("batch_id")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("symbol").alias("n_symbols"),
            count_distinct("timestamp_ingestion").alias("n_writes"),
            count_if(finite("last_price") > 0).alias("n_priced"),
        )
        .withColumn(
            "expected_symbols",
            percentile("n_symbols", 0.5).over(
                batch_window().rowsBetween(-lookback, -1)
            ),
        )
        .withColumn("status", status)
    )


def compute_ingestion_lag(
    tickers: DataFrame, stale_threshold_ms: int = HOUR_MS
) -> DataFrame:
    """Summarize the lag from close time to ingestion for each batch, with exact percentiles."""
    lags = tickers.select(
        "batch_id",
        (unix_millis("timestamp_ingestion") - col("close_time")).alias("lag"),
    )
    lag = col("lag")
    percentiles = {"p50_lag_ms": 50, "p99_lag_ms": 99}
    aggregates = alias_columns(
        n_future=count_if(lag < 0),
        n_stale=count_if(lag > stale_threshold_ms),
        max_lag_ms=F.max(lag),
    )
    return compute_exact_percentiles(
        lags, ["batch_id"], "lag", percentiles, aggregates, interpolate=False
    ).select(
        "batch_id",
        col("n_values").alias("n_timed"),
        "n_future",
        "n_stale",
        *percentiles,
        "max_lag_ms",
    )


def find_bad_ticks(
    tickers: DataFrame,
    window_radius: int = 5,
    min_neighbours: int = 4,
    factor: float = 2.0,
) -> DataFrame:
    """Find outlier prices more than `factor` times above or below the median of `window_radius` points either side."""
    offsets = [offset for offset in range(-window_radius, window_radius + 1) if offset]
    neighbours = {
        f"near_{index}": ("price", offset) for index, offset in enumerate(offsets)
    }
    price = col("price")
    n_neighbours = col("n_neighbours")
    median = col("local_median")
    middle_values_sum = get("prices", shiftright(n_neighbours - 1, 1)) + get(
        "prices", shiftright(n_neighbours, 1)
    )
    return (
        with_lag_lead(get_price_points(tickers), neighbours)
        # Filter before sorting: most prices are within `factor` of every neighbour, so cannot be outliers.
        .filter(
            ~price.between(greatest(*neighbours) / factor, least(*neighbours) * factor)
        )
        .withColumn("prices", sort_array(array_compact(array(*neighbours))))
        .withColumn("n_neighbours", size("prices"))
        .withColumn("local_median", middle_values_sum / 2)
        .filter(
            (n_neighbours >= min_neighbours)
            & ~price.between(median / factor, median * factor)
        )
        .select("symbol", "close_time", price.alias("last_price"), median, n_neighbours)
    )


def find_unlisted_symbols(tickers: DataFrame, pairs: DataFrame) -> DataFrame:
    """Find symbols missing from `pairs` and suggest a match, ignoring case and surrounding spaces."""
    normalized_symbol = upper(trim("symbol")).alias("tidied")
    suggestions = pairs.groupBy(normalized_symbol).agg(
        F.min("symbol").alias("suggested_symbol")
    )
    return (
        tickers.filter("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(
            count("*").alias("n_rows"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
        .join(pairs, "symbol", "left_anti")
        .select("*", normalized_symbol)
        .join(suggestions, "tidied", "left")
        .drop("tidied")
    )


def compute_volume_drift(tickers: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between the volumes of consecutive snapshots.

    Each volume is used in two comparisons: its own snapshot's and the next one's. Both empirical
    CDFs are computed as distributed running counts, so no single task has to hold a full distribution.
    """
    volumes = filter_snapshots(tickers).select(
        "batch_id", finite("quote_volume").alias("volume")
    )
    adjacent_batch_columns = {
        "prev_batch_id": F.lag("batch_id").over(batch_window()),
        "n_prev_values": F.lag("n_values").over(batch_window()),
        "next_batch_id": lead("batch_id").over(batch_window()),
    }
    batch_sizes = materialize(
        volumes.groupBy("batch_id")
        .agg(count("volume").alias("n_values"))
        .withColumns(adjacent_batch_columns)
    )

    comparison_rows = explode_rows(
        {"batch_id": "batch_id", "is_own": lit(True)},
        {"batch_id": "next_batch_id", "is_own": lit(False)},
    )
    value_counts = (
        lookup_join(volumes, batch_sizes, "batch_id")
        .select("volume", comparison_rows)
        .dropna()
        .groupBy("batch_id", "volume")
        .agg(count_if("is_own").alias("own"), count_if(~col("is_own")).alias("prev"))
    )
    partitioned_counts = partition_by_range(value_counts, ["batch_id", "volume"])
    cumulative_counts = with_running_totals(
        partitioned_counts, ["batch_id"], ["volume"], own_up_to="own", prev_up_to="prev"
    )
    cdf_diff = F.abs(
        try_divide("own_up_to", "n_values") - try_divide("prev_up_to", "n_prev_values")
    )
    distances = (
        lookup_join(cumulative_counts, batch_sizes, "batch_id")
        .groupBy("batch_id")
        .agg(F.max(cdf_diff).alias("ks_distance"))
    )
    return (
        batch_sizes.filter("prev_batch_id IS NOT NULL")
        .join(distances, "batch_id", "left")
        .select("batch_id", "prev_batch_id", "n_values", "n_prev_values", "ks_distance")
    )


def decimal_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each decimal string field in the history to show what a numeric cast would lose."""
    return profile_decimals(read_tickers(spark, data_dir))


def reading_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history to one row per exchange reading."""
    return deduplicate_readings(read_tickers(spark, data_dir))


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag snapshots that are incomplete, were written more than once or have no valid prices."""
    return check_snapshot_completeness(read_tickers(spark, data_dir))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the ingestion lag of each batch's readings."""
    return compute_ingestion_lag(read_tickers(spark, data_dir))


def bad_tick_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices in the history that are outliers relative to neighbouring ticks."""
    return find_bad_ticks(read_tickers(spark, data_dir))


def unlisted_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unlisted symbols, which inflate the distinct count, and suggest the intended pair."""
    return find_unlisted_symbols(
        read_tickers(spark, data_dir), read_pairs(spark, data_dir)
    )


def volume_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the volume distribution between consecutive snapshots."""
    return compute_volume_drift(read_tickers(spark, data_dir))
