"""An SCD Type 2 price table with one row per pair and price change, each with a validity range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lag, lead, lit, when

from quotemill.functions.structs import alias_columns
from quotemill.functions.windows import symbol_window, cumulative_window
from quotemill.operators.instalments import build_range_predicates
from quotemill.operators.snapshots import get_snapshot_prices, filter_snapshots
from quotemill.sources.tables import read_tickers
from quotemill.storage.scratch import scratch_path
from quotemill.storage.versioned import VersionedTable

_SCHEMA = (
    "symbol string, version_no int, last_price double, valid_from string, valid_to string, "
    "n_snapshots bigint, closed_by string"
)
_OPEN = "open"


class PriceVersions:
    """Version history of each symbol's snapshot price; `valid_to` is null for the open (current) version.

    Closed versions are partitioned by the load that closed them and never rewritten. A load reads
    only the open versions, so its cost does not grow with the length of the history.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, _SCHEMA, by="closed_by")

    def load(self, tickers: DataFrame) -> None:
        """Apply snapshots newer than the table's high-water mark; all others are ignored."""
        high_water_mark = self._table.mark()
        new_snapshots = filter_snapshots(
            tickers
            if high_water_mark is None
            else tickers.filter(col("batch_id") > high_water_mark)
        )
        latest_batch_id = new_snapshots.agg(F.max("batch_id")).first()[0]
        if latest_batch_id is None:
            return
        versions = _extend_open_versions(
            self._table.read([_OPEN]), get_snapshot_prices(new_snapshots)
        )
        load_partition = f"load-{latest_batch_id}"
        closed_by = when(isnull("valid_to"), _OPEN).otherwise(load_partition)
        self._table.commit(
            versions.withColumn("closed_by", closed_by),
            latest_batch_id,
            [_OPEN, load_partition],
        )

    def read(self) -> DataFrame:
        """Return all versions, open and closed."""
        return self._table.read().drop("closed_by")


def _extend_open_versions(open_versions: DataFrame, prices: DataFrame) -> DataFrame:
    """Merge later prices (one row per symbol and snapshot) into the open versions, adding a version per change."""
    observations = prices.select(
        "symbol",
        *alias_columns(last_price="price", valid_from="batch_id", n_snapshots=lit(1)),
    )
    window = symbol_window("valid_from")
    has_changed = ~col("last_price").eqNullSafe(lag("last_price").over(window))
    # An open version sorts first and seeds the running sum with its version number; each price change adds one.
    return (
        observations.unionByName(open_versions, allowMissingColumns=True)
        .withColumn("step", coalesce("version_no", has_changed.cast("int")))
        .withColumn("version_no", F.sum("step").over(cumulative_window(window)))
        .groupBy("symbol", "version_no", "last_price")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("n_snapshots").alias("n_snapshots"),
        )
        .withColumn("valid_to", lead("valid_from").over(window))
    )


def price_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history's snapshots incrementally and return the stored versions."""
    tickers = read_tickers(spark, data_dir)
    versions = PriceVersions(spark, scratch_path(spark, "price-versions"))
    for predicate in build_range_predicates(tickers, col("batch_id")):
        versions.load(tickers.filter(predicate))
    return versions.read()
