"""A distributed Bloom filter of readings, stored as a table so it can scale beyond one machine."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from quotemill.operators.joins import lookup_join
from quotemill.operators.prices import IS_READING
from quotemill.storage.folders import Folder

_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")

# With 256-bit blocks this is 4 bytes per reading, for a false positive rate of about 1 in 20,000.
READINGS_PER_BLOCK = 8


class ReadingBloomFilter:
    """Blocked Bloom filter over a history's (symbol, close time) keys, with no false negatives.

    Each reading sets two bits in each word of one block. Blocks are stored as rows, so building
    is an aggregation and probing is a join.
    """

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        self._n_blocks = int(folder.read_text("_n_blocks"))
        schema = ", ".join(f"{column} bigint" for column in ("block", *_WORD_COLUMNS))
        self._blocks = spark.read.schema(schema).parquet(folder.uri)

    @classmethod
    def build(cls, tickers: DataFrame, path: str) -> ReadingBloomFilter:
        """Build a filter from the ticker history and write it to a new folder."""
        n_blocks = tickers.count() // READINGS_PER_BLOCK + 1
        word_aggregates = (
            bit_or(mask).alias(word) for word, mask in _bit_masks().items()
        )
        tickers.filter(IS_READING).groupBy(_block_index(n_blocks)).agg(
            *word_aggregates
        ).write.parquet(path)
        Folder(tickers.sparkSession, path).write_text("_n_blocks", str(n_blocks))
        return cls(tickers.sparkSession, path)

    def probe(self, df: DataFrame) -> DataFrame:
        """Add a `maybe_known` flag by testing each row's `symbol` and `close_time` against the filter."""
        bit_checks = (
            col(word).bitwiseAND(mask).eqNullSafe(mask)
            for word, mask in _bit_masks().items()
        )
        maybe_known = functools.reduce(operator.and_, bit_checks, expr(IS_READING))
        joined = lookup_join(
            df.select("*", _block_index(self._n_blocks)), self._blocks, "block", "left"
        )
        return joined.select(*df.columns, maybe_known.alias("maybe_known"))


def _block_index(n_blocks: int) -> Column:
    return pmod(xxhash64("symbol", "close_time"), n_blocks).alias("block")


def _bit_masks() -> dict[str, Column]:
    """Return a reading's two-bit mask for each word. Each bit position comes from six bits of a second hash."""
    second_hash = xxhash64("close_time", "symbol")
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftright(second_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(2 * len(_WORD_COLUMNS))
    )
    bits = [call_function("shiftleft", one, position) for position in bit_positions]
    return {
        word: bits[2 * index].bitwiseOR(bits[2 * index + 1])
        for index, word in enumerate(_WORD_COLUMNS)
    }
