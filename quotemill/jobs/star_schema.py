"""Star schema for the dashboards: a pair dimension and a daily fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    isnull,
    when,
    zeroifnull,
)

from quotemill.errors import RowCountError
from quotemill.functions.batches import batch_day
from quotemill.functions.structs import alias_columns
from quotemill.operators.instalments import build_range_predicates
from quotemill.operators.kpis import with_metrics
from quotemill.operators.ranking import with_row_number
from quotemill.sources.tables import read_pairs, read_tickers
from quotemill.storage.partitioned import PARTITION_COUNT_THRESHOLD, PartitionedTable
from quotemill.storage.scratch import materialize_with_metrics, release, scratch_path
from quotemill.storage.versioned import VersionedTable

_DIMENSION_SCHEMA = "symbol string, pair_key bigint, base_asset string, quote_asset string, is_placeholder boolean"
_FACT_SCHEMA = (
    "batch_day string, pair_key bigint, n_rows bigint, n_batches bigint, "
    "min_price double, max_price double, avg_price double, max_quote_volume double"
)


class StarSchema:
    """A pair dimension and daily fact table, linked by a stable surrogate key (`pair_key`) per symbol.

    A traded symbol missing from `pairs` gets a placeholder row, which is updated if it is listed later.
    The dimension is committed before the facts, so an interruption never leaves orphaned facts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.dimension = VersionedTable(spark, f"{path}/dim_pair", _DIMENSION_SCHEMA)
        self.facts = PartitionedTable(
            spark, f"{path}/fact_pair_day", _FACT_SCHEMA, ["batch_day"]
        )

    def load(self, tickers: DataFrame, pairs: DataFrame) -> None:
        """Load complete days of tickers, overwriting the fact partitions for those days."""
        daily_metrics, stats = materialize_with_metrics(
            _aggregate_daily_metrics(tickers), days=collect_set("batch_day")
        )
        self.dimension.commit(
            self._dimension_with(daily_metrics.select("symbol"), pairs)
        )
        facts = daily_metrics.join(self.dimension.read(), "symbol", "left")
        self.facts.write(
            facts, clustered=len(stats["days"]) <= PARTITION_COUNT_THRESHOLD
        )
        release(daily_metrics)

    def verify(self) -> None:
        """Check referential integrity, raising `RowCountError` if any fact has no dimension row."""
        n_orphans = (
            self.facts.read()
            .join(self.dimension.read(), "pair_key", "left_anti")
            .count()
        )
        if n_orphans:
            raise RowCountError(f"{n_orphans} facts have no row in the pair dimension")

    def read(self) -> DataFrame:
        """Return the facts joined to the pair dimension."""
        dimension = self.dimension.read()
        facts = self.facts.read()
        measure_columns = facts.drop("batch_day", "pair_key").columns
        return facts.join(dimension, "pair_key").select(
            "batch_day", *dimension.columns, *measure_columns
        )

    def _dimension_with(self, traded_symbols: DataFrame, pairs: DataFrame) -> DataFrame:
        dimension = self.dimension.read()
        max_key = dimension.agg(zeroifnull(F.max("pair_key"))).first()[0]
        new_symbols = (
            traded_symbols.union(pairs.select("symbol"))
            .distinct()
            .join(dimension, "symbol", "left_anti")
        )
        new_symbols = with_row_number(
            new_symbols, [], ["symbol"], "pair_key"
        ).withColumn("pair_key", col("pair_key") + max_key)
        listed_pairs = pairs.select(
            "symbol",
            *alias_columns(listed_base="base_asset", listed_quote="quote_asset"),
        )
        return (
            dimension.unionByName(new_symbols, allowMissingColumns=True)
            .join(listed_pairs, "symbol", "left")
            .withColumn("base_asset", coalesce("listed_base", "base_asset"))
            .withColumn("quote_asset", coalesce("listed_quote", "quote_asset"))
            .withColumn("is_placeholder", isnull("base_asset"))
        )


def _aggregate_daily_metrics(tickers: DataFrame) -> DataFrame:
    positive_price = when(col("last_price") > 0, col("last_price"))
    return (
        with_metrics(tickers.filter("symbol IS NOT NULL"), finite_only=True)
        .groupBy(batch_day(), "symbol")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("batch_id").alias("n_batches"),
            F.min(positive_price).alias("min_price"),
            F.max(positive_price).alias("max_price"),
            avg(positive_price).alias("avg_price"),
            F.max("quote_volume").alias("max_quote_volume"),
        )
    )


def dashboard_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history in two consecutive date ranges and return the facts joined to the pair dimension."""
    tickers = read_tickers(spark, data_dir)
    pairs = read_pairs(spark, data_dir)
    star_schema = StarSchema(spark, scratch_path(spark, "star-schema"))
    for predicate in build_range_predicates(tickers, batch_day(), count=2):
        star_schema.load(tickers.filter(predicate), pairs)
    star_schema.verify()
    return star_schema.read()
