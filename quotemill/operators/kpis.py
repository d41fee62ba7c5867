"""Per-batch KPIs and ascending and descending volume rankings for the dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    try_divide,
    when,
)

from quotemill.functions.numbers import finite, number
from quotemill.operators.ranking import top_k
from quotemill.schema import RANKING_SIZE, SORT_DIRECTIONS

KPI_INPUTS = ("symbol", "last_price", "quote_volume", "timestamp_ingestion")
PARTIAL_KPI_SCHEMA = (
    "symbol string, n_rows bigint, n_prices bigint, price_sum double, "
    "last_price_min double, last_price_max double, latest_ingestion timestamp"
)


def with_metrics(tickers: DataFrame, finite_only: bool = False) -> DataFrame:
    """Parse the `last_price` and `quote_volume` strings as numbers.

    NaN and infinities are preserved unless `finite_only` is set, so that a broken feed shows up
    in the KPIs instead of being hidden.
    """
    parse = finite if finite_only else number
    return tickers.withColumns(
        {name: parse(name) for name in ("last_price", "quote_volume")}
    )


def filter_priced(metrics: DataFrame) -> DataFrame:
    """Keep rows with a non-zero price. The feed reports 0 for a pair with no price."""
    return metrics.filter("last_price != 0")


def filter_tradable(metrics: DataFrame) -> DataFrame:
    """Keep priced rows with a non-null volume, which may be 0."""
    return filter_priced(metrics).filter("quote_volume IS NOT NULL")


def compute_kpis(metrics: DataFrame, keys: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Compute one KPI record per group in a single scan. With no keys, even empty input yields a record.

    The minimum and mean price exclude zeros, while the maximum includes them.
    """
    return (
        merge_partial_kpis(to_partial_kpis(metrics, keys), keys)
        .groupBy(*keys)
        .agg(*kpi_aggregates())
    )


def to_partial_kpis(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each row to a mergeable partial KPI aggregate."""
    price = col("last_price")
    return metrics.select(
        *keys,
        "symbol",
        lit(1).alias("n_rows"),
        when(price != 0, 1).otherwise(0).alias("n_prices"),
        price.alias("price_sum"),
        when(price != 0, price).alias("last_price_min"),
        price.alias("last_price_max"),
        col("timestamp_ingestion").alias("latest_ingestion"),
    )


def merge_partial_kpis(partial_kpis: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial KPIs into one row per group and symbol. Retaining the symbol keeps distinct counts exact."""
    return partial_kpis.groupBy(*keys, "symbol").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_prices").alias("n_prices"),
        F.sum("price_sum").alias("price_sum"),
        F.min("last_price_min").alias("last_price_min"),
        F.max("last_price_max").alias("last_price_max"),
        F.max("latest_ingestion").alias("latest_ingestion"),
    )


def kpi_aggregates(symbols_repeat: bool = False) -> list[Column]:
    """Return the aggregate expressions that combine a group's partial KPIs into its KPI record.

    Set `symbols_repeat` unless the partial KPIs are already merged to one row per group and symbol.
    """
    count_symbols = count_distinct if symbols_repeat else count
    return [
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        count_symbols("symbol").alias("count_cryptos"),
        F.min("last_price_min").alias("last_price_min"),
        F.max("last_price_max").alias("last_price_max"),
        try_divide(F.sum("price_sum"), F.sum("n_prices")).alias("last_price_avg"),
        F.max("latest_ingestion").alias("latest_ingestion"),
    ]


def rank_volumes_by_batch(
    metrics: DataFrame, keys: Sequence[str] = ("batch_id",)
) -> DataFrame:
    """Return the ascending and descending volume rankings of each batch's tradable rows."""
    return rank_volumes_by_group(
        filter_tradable(metrics).select(*keys, "symbol", "last_price", "quote_volume"),
        keys,
    )


def rank_volumes_by_group(
    candidates: DataFrame,
    keys: Sequence[str] = (),
    sides: Sequence[str] = SORT_DIRECTIONS,
    length: int = RANKING_SIZE,
) -> DataFrame:
    """Return each group's rows with the lowest (`side` asc) and highest (`side` desc) `quote_volume`.

    Ties are broken by symbol and then price, so the rankings are deterministic.
    """
    exploded = candidates.withColumn("side", explode(lit(list(sides))))
    asc_sort_key = when(col("side") == "asc", col("quote_volume"))
    ranked = top_k(
        exploded,
        [*keys, "side"],
        [asc_sort_key, desc("quote_volume"), "symbol", "last_price"],
        length,
    )
    return ranked.select(*keys, "side", "list_rank", *candidates.drop(*keys).columns)


def rank_volumes_overall(
    candidates: DataFrame, side: str, length: int = RANKING_SIZE
) -> DataFrame:
    """Return the global volume ranking for `side`. Each task keeps a heap of `length` rows, avoiding a full sort."""
    volume_order = asc("quote_volume") if side == "asc" else desc("quote_volume")
    top_rows = candidates.orderBy(volume_order, "symbol", "last_price").limit(length)
    return rank_volumes_by_group(top_rows, sides=[side], length=length)
