"""Running totals and row numbers over groups of any size.

A window partitioned by feed or database would sort the largest group in a single task. Instead, rows
are range-partitioned into slices of similar size. Window functions run within each slice, and when
a group spans a slice boundary, the aggregate of its preceding slices is carried over.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    col,
    collect_list,
    expr,
    from_json,
    get,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from evenkeel.functions.expressions import all_of
from evenkeel.functions.values import LOSSLESS_JSON_OPTIONS
from evenkeel.operators.frames import union_all, with_columns_no_pushdown
from evenkeel.operators.keyed import semi_join_keys

MIN_ROWS_PER_SLICE = 20
MAX_ROWS_PER_SLICE = 2_000_000
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 20

SLICE = "_slice"


@dataclass(frozen=True)
class Cuts:
    """Range partition boundaries: ``keys`` is a constant sorted array of ``count`` values of the ``order`` columns.

    The boundaries are computed up front, so slice assignment is deterministic across task retries.
    """

    order: Sequence[str]
    keys: Column
    count: int

    @classmethod
    def from_sample(
        cls,
        df: DataFrame,
        order_cols: Sequence[str],
        num_slices: int,
        sample_fraction: float,
    ) -> "Cuts":
        """Compute boundaries that split a sample of ``df`` into equal slices. The sample must fit in one task."""
        keys_df = df.select(*order_cols)
        boundaries_json = "[]"
        num_boundaries = 0
        if num_slices > 1:
            sorted_sample = sort_array(collect_list(struct("*"))).alias("sample")
            indices_sql = f"transform(sequence(1L, {num_slices - 1}), piece -> int(piece * size(sample) div {num_slices}))"
            boundaries = array_compact(
                transform(expr(indices_sql), lambda index: get("sample", index))
            )
            sample_df = keys_df.sample(min(1.0, sample_fraction), seed=0).agg(
                sorted_sample
            )
            boundaries_json, num_boundaries = sample_df.select(
                to_json(boundaries, LOSSLESS_JSON_OPTIONS), size(boundaries)
            ).first()
        return cls(
            order_cols,
            from_json(
                lit(boundaries_json), ArrayType(keys_df.schema), LOSSLESS_JSON_OPTIONS
            ),
            num_boundaries,
        )

    @classmethod
    def for_tasks(cls, df: DataFrame, order_cols: Sequence[str]) -> "Cuts":
        """Compute boundaries for enough slices to use every core and keep each task small."""
        num_rows = df.count()
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_slices = min(
            max(4 * num_cores, num_rows // MAX_ROWS_PER_SLICE),
            num_rows // MIN_ROWS_PER_SLICE,
            MAX_SLICES,
        )
        return cls.from_sample(
            df,
            order_cols,
            num_slices,
            num_slices * SAMPLES_PER_SLICE / max(num_rows, 1),
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column: the number of boundaries less than or equal to the row's sort key."""
        df = df.withColumn(SLICE, lit(0))
        slice_index = col(SLICE)
        sort_key = struct(*self.order)
        # Binary search, with one projection per step so that it stays within codegen.
        for stride in (1 << bit for bit in reversed(range(self.count.bit_length()))):
            reaches_boundary = get(self.keys, slice_index + (stride - 1)) <= sort_key
            df = df.withColumn(
                SLICE, slice_index + when(reaches_boundary, stride).otherwise(0)
            )
        return df


def add_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the cumulative sum of each value within its group, including the current row.

    ``df`` is scanned several times, so pass a table or a materialized DataFrame.
    """
    return _add_running_aggregates(
        df,
        group_cols,
        order_cols,
        values,
        F.sum,
        _null_safe_add,
        last_row=Window.currentRow,
    )


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    return add_running_sums(df, group_cols, order_cols, {output_col: lit(1)})


def add_preceding_max(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the maximum of each value over the group's preceding rows, or null if none has a value.

    If the value is a struct that starts with the order columns, this acts as an as-of join.
    """
    return _add_running_aggregates(
        df, group_cols, order_cols, values, F.max, greatest, last_row=-1
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return zeroifnull(left) + zeroifnull(right)


def _add_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    values: Mapping[str, Column],
    agg_func: Callable[[Column], Column],
    combine_func: Callable[[Column, Column], Column],
    last_row: int,
) -> DataFrame:
    def running_agg(value: Column, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, last_row)
        )
        return agg_func(value).over(window)

    boundaries = Cuts.for_tasks(df, [*group_cols, *order_cols])
    if not boundaries.count:
        return df.withColumns(
            {
                name: combine_func(lit(None), running_agg(value, *group_cols))
                for name, value in values.items()
            }
        )
    sliced_df = boundaries.assign(df)
    # There is at most one row per slice, so MAX_SLICES bounds the broadcast size.
    carryover_df = broadcast(_carried(df, boundaries, group_cols, values, agg_func))
    joined_df = sliced_df.join(
        carryover_df, struct(SLICE, *group_cols) == col("_into"), "left"
    )
    result_cols = {
        name: combine_func(
            col("_carried")[name], running_agg(value, SLICE, *group_cols)
        )
        for name, value in values.items()
    }
    return joined_df.withColumns(result_cols).drop(SLICE, "_into", "_carried")


def _carried(
    df: DataFrame,
    boundaries: Cuts,
    group_cols: Sequence[str],
    values: Mapping[str, Column],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """For each boundary, aggregate the preceding rows of the one group that may span it."""
    boundaries_df = df.sparkSession.range(0, 1, 1, 1).select(
        posexplode(boundaries.keys).alias(SLICE, "cut")
    )
    placeholders_df = boundaries_df.select(
        SLICE, *(col("cut")[name].alias(name) for name in group_cols)
    )
    # Filter out groups without a boundary first, which is cheaper than assigning their rows to slices.
    sliced_df = boundaries.assign(
        semi_join_keys(df, broadcast(placeholders_df.drop(SLICE))) if group_cols else df
    )
    next_boundary = get(boundaries.keys, col(SLICE))
    flagged_df = with_columns_no_pushdown(
        sliced_df,
        _is_split=all_of(
            next_boundary[name].eqNullSafe(col(name)) for name in group_cols
        ),
    )
    split_groups_df = flagged_df.filter("_is_split").select(
        SLICE, *group_cols, *(value.alias(name) for name, value in values.items())
    )
    grouped_by_slice = union_all([split_groups_df, placeholders_df]).groupBy(
        SLICE, *group_cols
    )
    cumulative_window = Window.partitionBy(*group_cols).orderBy(SLICE)
    return grouped_by_slice.agg(
        *(agg_func(col(name)).alias(name) for name in values)
    ).select(
        struct((col(SLICE) + 1).alias(SLICE), *group_cols).alias("_into"),
        struct(
            *(
                agg_func(col(name)).over(cumulative_window).alias(name)
                for name in values
            )
        ).alias("_carried"),
    )
