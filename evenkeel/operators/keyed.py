"""Key-based deduplication, lookups, upserts and deletes."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, desc, expr, lit, row_number
from pyspark.sql.types import IntegralType, StringType, TimestampType

from evenkeel.functions.expressions import column, quoted, named_struct

DELETED = "_deleted"


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, with optional aggregates over all rows of that key.

    Partial aggregation runs before the shuffle, so a hot key contributes at most one shuffled row
    per task.
    """
    latest_row = expr(
        f"max_by({_struct_sql(name for name in df.columns if name not in key_cols)}, {_struct_sql(order_cols)}) AS _winner"
    )
    grouped_df = df.groupBy(*map(quoted, key_cols)).agg(
        latest_row, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return grouped_df.selectExpr(
        *(
            ("" if name in key_cols else "_winner.") + quoted(name)
            for name in df.columns
        ),
        *aggregates,
    )


def latest_per_long_key(
    df: DataFrame, group_col: str, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Like ``latest_per_key`` on ``group_col`` and ``key_cols``, for keys that share a prefix or contain arrays.

    The sort has to read both rows in a comparison unless their first columns differ, so a leading hash
    column resolves nearly all comparisons. The rows of a group stay contiguous in each task's output.
    Spark also applies the top-1 window limit before the shuffle and, unlike ``max_by``, rebuilds no nested values.
    """
    sort_prefix = f"shiftleft(bigint(hash({quoted(group_col)})), 32) | (hash({', '.join(map(quoted, key_cols))}) & {(1 << 32) - 1})"
    window = Window.partitionBy("_lead", *map(column, (group_col, *key_cols))).orderBy(
        *map(desc, map(column, order_cols))
    )
    ranked_df = df.withColumn("_lead", expr(sort_prefix)).withColumn(
        "_age", row_number().over(window)
    )
    return ranked_df.filter("_age = 1").drop("_lead", "_age")


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, which must contain only the key columns."""
    return _join_on_keys(df, keys_df, "left_semi")


def lookup_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Like ``semi_join_keys``, but pushes the key range down to the scan of ``df``.

    Files and row groups outside that range are skipped, so looking up a few keys in clustered data is
    fast. ``keys_df`` is read twice, so it should be cheap to compute.
    """
    return semi_join_keys(df.filter(key_range_predicate(keys_df)), keys_df)


def key_range_predicate(keys_df: DataFrame) -> Column:
    """Build a min/max scan predicate that covers all keys in ``keys_df``. Columns containing nulls are unbounded."""
    predicate = lit(True)
    range_fields = (
        field
        for field in keys_df.schema
        if isinstance(field.dataType, (IntegralType, StringType, TimestampType))
    )
    if range_cols := [column(field.name) for field in range_fields]:
        stats_exprs = (
            named_struct(
                low=F.min(col), high=F.max(col), has_null=bool_or(col.isNull())
            )
            for col in range_cols
        )
        for col, (stats,) in zip(
            range_cols, keys_df.agg(*stats_exprs).toArrow().to_pydict().values()
        ):
            if not stats["has_null"]:
                predicate &= col.between(stats["low"], stats["high"])
    return predicate


def anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is not in ``keys_df``, which must contain only the key columns."""
    return _join_on_keys(df, keys_df, "left_anti")


def filter_newer_changes(
    changes_df: DataFrame,
    existing_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Return the changes that have a new key or are newer by ``order_cols`` than the existing row for their key."""
    positions_df = existing_df.selectExpr(
        *_alias_key_columns(key_cols), f"{_struct_sql(order_cols)} AS _position"
    )
    return changes_df.join(
        positions_df,
        expr(
            f"{_key_join_condition(key_cols)} AND {_struct_sql(order_cols)} <= _position"
        ),
        "left_anti",
    )


def apply_changes(
    df: DataFrame, changes_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Apply full-row upserts and ``DELETED`` tombstones to ``df``. Expects at most one change per key."""
    unchanged_df = anti_join_keys(df, changes_df.select(*map(quoted, key_cols)))
    return unchanged_df.unionByName(
        changes_df.filter(~F.col(DELETED)).drop(DELETED), allowMissingColumns=True
    )


def _join_on_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    return df.join(
        keys_df.selectExpr(*_alias_key_columns(keys_df.columns)),
        expr(_key_join_condition(keys_df.columns)),
        how,
    )


def _alias_key_columns(key_cols: Sequence[str]) -> list[str]:
    return [f"{quoted(name)} AS _key_{index}" for index, name in enumerate(key_cols)]


def _key_join_condition(key_cols: Sequence[str]) -> str:
    return " AND ".join(
        f"{quoted(name)} <=> _key_{index}" for index, name in enumerate(key_cols)
    )


def _struct_sql(names: Iterable[str]) -> str:
    return f"struct({', '.join(map(quoted, names))})"
