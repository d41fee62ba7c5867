"""Streaming jobs that maintain the dashboard KPI table and volume leaderboard."""

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, struct, unix_millis
from pyspark.sql.streaming import DataStreamWriter

from quotemill.frames import collect_calendar_values
from quotemill.functions.batches import batch_day
from quotemill.functions.clock import epoch_hour
from quotemill.operators.kpis import (
    KPI_INPUTS,
    PARTIAL_KPI_SCHEMA,
    kpi_aggregates,
    merge_partial_kpis,
    to_partial_kpis,
    filter_tradable,
    rank_volumes_by_group,
    with_metrics,
)
from quotemill.operators.prices import IS_READING
from quotemill.schema import RANKING_SIZE
from quotemill.sources.tables import read_tickers
from quotemill.storage.reports import ReportStore
from quotemill.storage.scratch import materialize, release
from quotemill.storage.versioned import AccumulatingTable, VersionedTable
from quotemill.streaming.runtime import StreamJob, assign_deliveries_by_hash, replay

_PARTIAL_KPI_SCHEMA = f"batch_id string, {PARTIAL_KPI_SCHEMA}, batch_day string"
_LEADERBOARD_SCHEMA = "side string, list_rank int, symbol string, close_time bigint, last_price double, quote_volume double"


class IncrementalKpis(StreamJob):
    """Maintains one KPI record per batch, even when a batch spans several micro-batches.

    Final records contain a distinct count and cannot be merged. Each micro-batch therefore appends
    partial aggregates per batch and symbol, from which the affected batches' records are recomputed.
    """

    columns = ("batch_id", *KPI_INPUTS)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._tallies = AccumulatingTable(
            spark,
            f"{path}/tallies",
            _PARTIAL_KPI_SCHEMA,
            _merge_batch_partials,
            by="batch_day",
        )
        self._store = ReportStore(spark, f"{path}/reports")

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        affected_keys = self._add_tallies(batch_df, epoch)
        batch_ids = {key.batch_id for key in affected_keys}
        days = {key.batch_day for key in affected_keys}
        partials = self._tallies.read(days).filter(col("batch_id").isin(batch_ids))
        self._store.write_kpis(
            partials.groupBy("batch_id").agg(*kpi_aggregates(symbols_repeat=True))
        )

    def _add_tallies(self, batch_df: DataFrame, epoch: int) -> list[Row]:
        """Store a micro-batch's partial aggregates idempotently and return its batch keys from the same scan."""
        key = struct("batch_id", batch_day())
        if self._tallies.has_merged(epoch):
            return collect_calendar_values(batch_df, key)
        partials = _merge_batch_partials(
            to_partial_kpis(with_metrics(batch_df), ["batch_id"])
        )
        observation = Observation()
        self._tallies.add(
            partials.observe(observation, collect_set(key).alias("touched")), epoch
        )
        return observation.get["touched"]

    def result(self) -> DataFrame:
        return self._store.kpis().drop("created_at", "run_id")


def _merge_batch_partials(tallies: DataFrame) -> DataFrame:
    return merge_partial_kpis(tallies, ["batch_id"]).select("*", batch_day())


class VolumeLeaders(StreamJob):
    """Publishes the pairs with the highest and lowest current volume after every micro-batch.

    Any pair may replace a leader whose volume drops, so Spark's state store keeps the latest reading
    of every symbol, not only the ranked ones. Each micro-batch emits only its updated symbols.
    The full state is reread only when a ranking's cutoff loosens.
    """

    columns = ("symbol", "close_time", "last_price", "quote_volume")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._board = VersionedTable(spark, f"{path}/board", _LEADERBOARD_SCHEMA)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        latest_readings = (
            filter_tradable(with_metrics(stream.filter(IS_READING), finite_only=True))
            .groupBy("symbol")
            .agg(
                F.max(struct("close_time", "quote_volume", "last_price")).alias(
                    "newest"
                )
            )
            .select("symbol", "newest.*")
        )
        return latest_readings.writeStream.outputMode("update")

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        # Spark commits its state only if the rows are consumed, even when a micro-batch is retried.
        changed = materialize(batch_df)
        if not self._board.has_merged(epoch):
            previous = self._board.read()
            unchanged = (
                previous.select(*changed.columns)
                .distinct()
                .join(changed, "symbol", "left_anti")
            )
            leaders = materialize(rank_volumes_by_group(changed.unionByName(unchanged)))
            cutoffs = _get_ranking_cutoffs(leaders)
            needs_full_scan = any(
                cutoffs[side] > old_cutoff
                for side, old_cutoff in _get_ranking_cutoffs(previous).items()
            )
            self._board.commit(
                (
                    rank_volumes_by_group(self._all_symbols(changed, epoch))
                    if needs_full_scan
                    else leaders
                ),
                epoch,
            )
            release(leaders)
        release(changed)

    def result(self) -> DataFrame:
        return self._board.read()

    def _all_symbols(self, changed: DataFrame, epoch: int) -> DataFrame:
        state = self.spark.read.load(
            f"{self.path}/checkpoint", "statestore", batchId=epoch - 1
        )
        stored = (
            state.select("key.symbol", "value.*")
            .toDF("symbol", "newest")
            .select("symbol", "newest.*")
        )
        return changed.unionByName(stored.join(changed, "symbol", "left_anti"))


def _get_ranking_cutoffs(leaderboard: DataFrame) -> dict[str, tuple[float, str]]:
    """Return the sort key of the last entry in each full ranking. All unranked symbols have a greater key."""
    last_entries = leaderboard.filter(col("list_rank") == RANKING_SIZE).collect()
    return {
        row.side: (row.quote_volume * (1 if row.side == "asc" else -1), row.symbol)
        for row in last_entries
    }


def stream_incremental_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history with batches split by event hour and return the KPI table."""
    event_hour = epoch_hour(coalesce("close_time", unix_millis("timestamp_ingestion")))
    return replay(
        IncrementalKpis,
        read_tickers(spark, data_dir),
        assign_deliveries_by_hash("batch_id", event_hour),
    )


def stream_volume_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history out of order and return the final volume leaderboard."""
    return replay(
        VolumeLeaders,
        read_tickers(spark, data_dir),
        assign_deliveries_by_hash("batch_id", "close_time"),
    )
