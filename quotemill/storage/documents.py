"""The dashboards' document store, written by executors through any Spark data source."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnotnull, lit, nullif, when

from quotemill.frames import to_struct_type, cached
from quotemill.functions.clock import format_microseconds, format_utc_timestamp
from quotemill.schema import SORT_DIRECTIONS
from quotemill.storage.partitioned import PartitionedTable

STATS_COLLECTION = "stats"
RANKING_COLLECTIONS = {side: f"batch_top_20_{side}" for side in SORT_DIRECTIONS}

# The fields that the dashboards read from KPI and ranking documents. `_id` and `batch_id`
# distinguish batches and make rewriting a batch idempotent in stores that upsert by key.
_KPI_DOCUMENT_SCHEMA = (
    "_id string, batch_id string, count_cryptos bigint, last_price_min double, last_price_max double, "
    "last_price_avg double, current_timestamp string, created_at string"
)
_RANKING_DOCUMENT_SCHEMA = "_id string, batch_id string, list_rank int, symbol string, lastPrice double, quoteVolume double"

COLLECTION_SCHEMAS = {STATS_COLLECTION: _KPI_DOCUMENT_SCHEMA} | dict.fromkeys(
    RANKING_COLLECTIONS.values(), _RANKING_DOCUMENT_SCHEMA
)

_FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet", "xml")


class DocumentStore:
    """Writes KPI records and volume rankings to three collections.

    `source` and `options` are passed to the Spark writer, with `{collection}` as a placeholder for
    the collection name. For example, `json` with `{"path": "/exports/{collection}"}`, or
    `mongodb` with `{"database": "market", "collection": "{collection}"}`.

    Unless `append` is set, file output is partitioned by batch, and rewriting a batch overwrites its
    partition. Other stores are always appended to and can deduplicate documents by `_id`.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        options: Mapping[str, str],
        append: bool = False,
    ):
        if not any("{collection}" in value for value in options.values()):
            raise ValueError("one of the options must hold {collection}")
        self._spark = spark
        self._source = source
        self._options = {"ignoreNullFields": "false", **options}
        self._replaces = source.lower() in _FILE_FORMATS and not append

    def add_kpis(self, kpis_df: DataFrame) -> None:
        """Write one document per KPI record. The timestamp is a UTC string that omits fractional seconds if zero."""
        fraction = nullif(format_microseconds("latest_ingestion"), lit("000000"))
        timestamp_str = when(
            isnotnull("latest_ingestion"),
            concat_ws(".", format_utc_timestamp("latest_ingestion"), fraction),
        )
        self._send(
            STATS_COLLECTION,
            kpis_df.withColumns(
                {"_id": col("batch_id"), "current_timestamp": timestamp_str}
            ),
        )

    def add_lists(
        self, rankings_df: DataFrame, batch_ids: Collection[str] = ()
    ) -> None:
        """Write one document per ranking entry to the collection for its side.

        When overwriting files, stale partitions are removed for any of `batch_ids` whose ranking is now empty.
        """
        documents_df = rankings_df.withColumnsRenamed(
            {"last_price": "lastPrice", "quote_volume": "quoteVolume"}
        )
        with cached(
            documents_df.withColumn("_id", concat_ws("/", "batch_id", "list_rank"))
        ) as keyed_df:
            for side, collection in RANKING_COLLECTIONS.items():
                self._send(collection, keyed_df.filter(col("side") == side), batch_ids)

    def read(self, collection: str) -> DataFrame:
        """Read all documents from a collection in `COLLECTION_SCHEMAS`."""
        if self._replaces:
            return self._files(collection).read().drop("batch")
        return self._spark.read.load(
            format=self._source,
            schema=COLLECTION_SCHEMAS[collection],
            **self._for(collection),
        )

    def _send(
        self, collection: str, df: DataFrame, batch_ids: Collection[str] = ()
    ) -> None:
        documents_df = df.to(to_struct_type(COLLECTION_SCHEMAS[collection]))
        if self._replaces:
            table = self._files(collection)
            written_partitions = table.write_small_partitions(
                documents_df.withColumn("batch", col("batch_id"))
            )
            table.withdraw({(batch_id,) for batch_id in batch_ids} - written_partitions)
        else:
            documents_df.write.save(
                format=self._source, mode="append", **self._for(collection)
            )

    def _files(self, collection: str) -> PartitionedTable:
        """Return the partitioned table that backs a collection.

        The batch ID is stored in each document as well as in the partition path, since importers read only file contents.
        """
        schema = f"{COLLECTION_SCHEMAS[collection]}, batch string"
        options = self._for(collection)
        return PartitionedTable(
            self._spark, options.pop("path"), schema, ["batch"], self._source, **options
        )

    def _for(self, collection: str) -> dict[str, str]:
        return {
            name: value.replace("{collection}", collection)
            for name, value in self._options.items()
        }
