"""Table checksums for testing equality without a row-level join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from evenkeel.functions.expressions import column
from evenkeel.functions.values import LOSSLESS_JSON_OPTIONS
from evenkeel.operators.diff import differences, diff_rows
from evenkeel.operators.frames import union_all
from evenkeel.operators.keyed import semi_join_keys
from evenkeel.operators.lookup import Lookup
from evenkeel.plans.copies import SIDES, CopiedTable

_SEEDS = (1, 2)


def digest(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's ``row_count`` and a ``digest`` of all non-grouping columns.

    Two 64-bit hashes are computed per row and summed exactly. The digest is therefore independent of
    row order and partitioning but sensitive to duplicates, and only partial sums are shuffled. It detects
    accidental differences but does not protect against deliberately crafted collisions.
    """
    hashes = _row_hashes(df, [name for name in df.columns if name not in group_cols])
    digest_input = concat_ws(
        ":", count("*"), *(F.sum(row_hash.cast("decimal(28,0)")) for row_hash in hashes)
    )
    truncated_hash = substring(sha2(digest_input, 256), 1, 32)
    return df.groupBy(*group_cols).agg(
        count("*").alias("row_count"), truncated_hash.alias("digest")
    )


def compare_digests(
    source: DataFrame, destination: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the source and destination row counts and digests per group, with an ``is_equal`` flag."""
    left, right = (
        digest(df, group_cols).toDF(*group_cols, f"{side}_rows", f"{side}_digest")
        for side, df in zip(SIDES, (source, destination))
    )
    defaults = {
        "source_rows": 0,
        "destination_rows": 0,
        "source_digest": "empty",
        "destination_digest": "empty",
    }
    is_equal = (col("source_digest") == col("destination_digest")).alias("is_equal")
    joined = left.join(right, list(group_cols), "full").fillna(defaults)
    return joined.select(
        *group_cols,
        "source_rows",
        "destination_rows",
        is_equal,
        "source_digest",
        "destination_digest",
    )


def compare_table_digests(tables: Sequence[CopiedTable]) -> DataFrame:
    """Compare source and destination digests for each database and table."""
    return union_all(
        compare_digests(*map(table.read, SIDES), ["db_name"]).select(
            "db_name",
            lit(table.label).alias("table_label"),
            F.expr("* EXCEPT (db_name)"),
        )
        for table in tables
    )


def diff_by_hash(
    source: DataFrame, destination: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the differing row pairs of two tables with the same columns.

    Intended for wide tables with few differences. The first join uses only the keys and 128 bits of
    hash per row, then full rows are read for the keys that differ. Matching rows are not shuffled
    in full as long as the differing keys are few enough to broadcast.
    """
    value_names = [name for name in source.columns if name not in key]
    key_cols = [column(name) for name in key]
    hashed_dfs = (
        df.select(*key_cols, struct(*_row_hashes(df, value_names)).alias("_hash"))
        for df in (source, destination)
    )
    diff_keys = Lookup.of(
        differences(diff_rows(*hashed_dfs, key)).select(*key_cols)
    ).hinted
    return differences(
        diff_rows(
            semi_join_keys(source, diff_keys),
            semi_join_keys(destination, diff_keys),
            key,
        )
    )


def _row_hashes(df: DataFrame, column_names: Sequence[str]) -> list[Column]:
    inputs = [
        expr for name in sorted(column_names) for expr in _hash_inputs(df.schema[name])
    ]
    return [xxhash64(lit(seed), *inputs) for seed in _SEEDS]


def _hash_inputs(field: StructField) -> tuple[Column, Column]:
    """Return a null flag (Spark's hash skips nulls) and the value, with nested types serialized as JSON."""
    value = column(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        value = to_json(value, LOSSLESS_JSON_OPTIONS)
    return value.isNull(), value
