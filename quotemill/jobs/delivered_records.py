"""Store all raw delivered records in a single table that tolerates schema evolution in the feed."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    parse_json,
    posexplode,
    unix_micros,
    when,
)

from quotemill.frames import session_defaults
from quotemill.operators.instalments import build_range_predicates
from quotemill.sources.inbox import validate_dumps
from quotemill.sources.tables import read_table
from quotemill.storage.partitioned import PartitionedTable
from quotemill.storage.scratch import (
    materialize_with_metrics,
    scratch_path,
    scratch_scope,
)

log = logging.getLogger(__name__)

_RECORD_SCHEMA = "dump_id bigint, record_no bigint, record variant, load_no int"
_FIELD_TYPE_SCHEMA = "member string, value_kind string, load_no int"
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


class DeliveredRecords:
    """Table with one variant row per record. Select any field by name, such as `record:lastPrice`.

    The table is partitioned by load. New fields or types require no changes to earlier partitions,
    and rerunning a load overwrites only its own partition.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._records = PartitionedTable(
            spark, f"{path}/records", _RECORD_SCHEMA, ["load_no"]
        )
        self._members = PartitionedTable(
            spark, f"{path}/members", _FIELD_TYPE_SCHEMA, ["load_no"]
        )

    def load(self, dumps: DataFrame, load_no: int) -> DataFrame:
        """Store records from accepted dumps and return the (`member`, `value_kind`) pairs not seen in earlier loads.

        `member` is a JSON Pointer with array indices replaced by `*`.
        """
        items = parse_json("accepted_json").cast("array<variant>")
        with session_defaults(dumps.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
            records_df = validate_dumps(dumps).select(
                "dump_id", posexplode(items).alias("place", "record")
            )
            metadata_cols = {"record_no": col("place") + 1, "load_no": lit(load_no)}
            self._records.write(records_df.withColumns(metadata_cols), clustered=True)

        with scratch_scope(dumps.sparkSession):
            fields_df = (
                _flatten_to_scalars(self._records.read([load_no]))
                .select("member", "value_kind")
                .distinct()
            )
            new_fields_df = fields_df.join(
                self._members.read(range(load_no)), fields_df.columns, "left_anti"
            )
            self._members.write(
                new_fields_df.withColumn("load_no", lit(load_no)), clustered=True
            )
        new_fields_df = self._members.read([load_no]).drop("load_no")
        log.info(
            "load %d brought %d new members or types; see %s",
            load_no,
            new_fields_df.count(),
            self._members.folder.uri,
        )
        return new_fields_df

    def records(self) -> DataFrame:
        """Return every stored `record` with its `dump_id`, 1-based `record_no` within the dump, and `load_no`."""
        return self._records.read()

    def values(self) -> DataFrame:
        """Flatten records to one row per string, number or boolean at any depth, with its JSON Pointer."""
        is_number = col("value_kind") == "number"
        return _flatten_to_scalars(self.records()).select(
            "dump_id",
            "record_no",
            "member_path",
            "value_kind",
            when(~is_number, col("node").cast("string")).alias("text_value"),
            when(is_number, col("node").cast("double")).alias("number_value"),
        )


def _flatten_to_scalars(records_df: DataFrame) -> DataFrame:
    """Explode objects and arrays one level at a time until only scalars remain."""
    nested_df = records_df.selectExpr(
        "dump_id", "record_no", "'' AS member_path", "'' AS member", "record AS node"
    )
    scalar_dfs, n_nested = [], 1
    while n_nested:
        children_df = _explode_children(nested_df)
        scalar_dfs.append(children_df.filter("value_kind != 'nested'"))
        nested_df, metrics = materialize_with_metrics(
            children_df.filter("value_kind = 'nested'"), n_rows=count("*")
        )
        n_nested = metrics["n_rows"]
    return reduce(DataFrame.union, scalar_dfs)


def _explode_children(nested_df: DataFrame) -> DataFrame:
    escaped_key = expr("replace(replace(key, '~', '~0'), '/', '~1')")
    value_kind_sql = """CASE substring_index(schema_of_variant(value), '<', 1)
        WHEN 'OBJECT' THEN 'nested' WHEN 'ARRAY' THEN 'nested' WHEN 'VOID' THEN NULL
        WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END"""
    return nested_df.lateralJoin(
        nested_df.sparkSession.tvf.variant_explode(col("node").outer())
    ).select(
        "dump_id",
        "record_no",
        concat_ws(
            "/", "member_path", coalesce(escaped_key, col("pos").cast("string"))
        ).alias("member_path"),
        concat_ws("/", "member", coalesce(escaped_key, lit("*"))).alias("member"),
        col("value").alias("node"),
        expr(value_kind_sql).alias("value_kind"),
    )


def schema_evolution_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded dumps in `picked_at` order and return all stored scalar values."""
    dumps = read_table(spark, data_dir, "json_dumps")
    table = DeliveredRecords(spark, scratch_path(spark, "records"))
    for load_no, predicate in enumerate(
        build_range_predicates(dumps, unix_micros("picked_at"))
    ):
        table.load(dumps.filter(predicate), load_no)
    return table.values()
