"""Skew-tolerant lookup joins, for data where a single join key may account for a third of the rows."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from evenkeel.functions.expressions import column, quoted
from evenkeel.session import get_conf_bytes, new_scratch_path
from evenkeel.sources.folders import HadoopDirectory

HOT_KEY_SHARE = 0.001
MAX_SALTS = 1024

# Size of the bitmap used by ``prefilter_by_bitmap``, in 64-bit words.
BITMAP_WORDS = 1 << 19

# Rows take several times more space in a hash table than in compressed Parquet.
_MEMORY_EXPANSION_FACTOR = 4


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per join key, and its estimated in-memory size in bytes."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize the DataFrame to a scratch path so that its size can be measured."""
        path = new_scratch_path(df.sparkSession, "lookup")
        df.write.parquet(path)
        return cls.read(df.sparkSession, path, df.schema)

    @classmethod
    def read(cls, spark: SparkSession, path: str, schema: StructType) -> "Lookup":
        return cls(
            spark.read.schema(schema).parquet(path),
            HadoopDirectory(spark, path).size() * _MEMORY_EXPANSION_FACTOR,
        )

    @property
    def is_small(self) -> bool:
        return self.size <= _get_broadcast_threshold(self.rows.sparkSession)

    @property
    def hinted(self) -> DataFrame:
        """The lookup table, with a broadcast hint if it is small enough. Use for joins without hot keys."""
        return broadcast(self.rows) if self.is_small else self.rows

    def join_to(
        self, df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` (the left side) to the lookup table.

        If the lookup table is within the session's broadcast threshold, it is broadcast to avoid
        shuffling ``df``. Otherwise, a salted join is used.
        """
        return (
            df.join(self.hinted, list(on), how)
            if self.is_small
            else salted_join(df, self.rows, on, how)
        )


def adaptive_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join an unmaterialized lookup table, relying on adaptive query execution (AQE).

    AQE broadcasts the lookup table if it is small at runtime, and otherwise splits skewed partitions.
    Splitting requires both sides to be shuffled for the join itself. Wrapping the join key in a struct
    forces that, even if the lookup table was just aggregated by the same columns. The join is null-safe.
    """
    join_key = struct(*on)
    return (
        df.withColumn("_key", join_key)
        .join(lookup_df.withColumn("_key", join_key).drop(*on), "_key", how)
        .drop("_key")
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join with salting, to distribute the rows of each hot key across many tasks.

    One scan of the join keys finds at most ``1 / HOT_KEY_SHARE`` hot key candidates. Only their rows in
    ``lookup_df`` are replicated, once per salt. The salt is a hash of the row, so it is deterministic
    across task retries. The join keys must have the same types on both sides.
    """
    num_salts = min(MAX_SALTS, 4 * df.sparkSession.sparkContext.defaultParallelism)
    key_hash = xxhash64(*on)
    hot_key_hashes = (
        df.select(key_hash.alias("key"))
        .stat.freqItems(["key"], HOT_KEY_SHARE)
        .first()[0]
    )
    is_hot = expr(
        f"_key IN ({', '.join(f'{value}L' for value in hot_key_hashes) or 'NULL'})"
    )
    hashable_cols = (
        column(name)
        for name, dtype in df.dtypes
        if not re.search(r"\b(variant|map)\b", dtype)
    )
    row_salt = when(is_hot, pmod(F.hash(*hashable_cols), lit(num_salts))).otherwise(0)
    lookup_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    left_df = df.withColumn("_key", key_hash).withColumn("_salt", row_salt).drop("_key")
    right_df = (
        lookup_df.withColumn("_key", key_hash)
        .withColumn("_salt", explode(lookup_salts))
        .drop("_key")
    )
    return left_df.join(right_df.hint("merge"), [*on, "_salt"], how).drop("_salt")


def prefilter_by_bitmap(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Keep the rows whose integer key ``on`` may occur in ``lookup_df``, without shuffling ``df``.

    The lookup keys are broadcast as a bounded-size bitmap. Keys equal modulo that size share a bit, so false
    positives are possible. Use before an exact join to keep most unmatched rows out of the shuffle.
    """
    word_index = pmod(shiftright(column(on), 6), lit(BITMAP_WORDS))
    bit_mask = expr(f"shiftleft(1L, int({quoted(on)} & 63))")
    bitmap_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        broadcast(bitmap_df),
        (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0),
        "left_semi",
    )


def fits_broadcast(spark: SparkSession, file_bytes: int) -> bool:
    """Return whether Parquet data of this size is expected to fit the broadcast threshold once in memory."""
    return file_bytes * _MEMORY_EXPANSION_FACTOR <= _get_broadcast_threshold(spark)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcast joins are disabled."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")
