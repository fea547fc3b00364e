"""Helpers for creating, combining and repartitioning DataFrames."""

import heapq
import math
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    inline,
    lit,
    octet_length,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import StructType

from evenkeel.functions.expressions import literal, named_struct

# Ordered withColumns steps; each may reference columns added by earlier steps. Unlike chained
# DataFrame calls, the list can be built once and reused for every micro-batch of a stream.
Steps = list[dict[str, Column]]

# Repartitioning pays off once a core's load exceeds the average by both this ratio and this many bytes.
MAX_SKEW_RATIO = 1.25
MIN_EXCESS_BYTES = 4 << 20
MAX_BYTES_PER_TASK = 128 << 20


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], ddl: str
) -> DataFrame:
    """Create a DataFrame of configuration records from literals, so that no Python worker is needed."""
    return spark.range(0, 1, 1, 1).select(
        inline(literal(list(rows), f"array<struct<{ddl}>>"))
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that joins with it are optimized away."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return (
        spark.range(1)
        .filter("false")
        .select(lit(None).cast(schema.toNullable()).alias("row"))
        .select("row.*")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def apply_column_steps(rows: DataFrame, steps: Steps) -> DataFrame:
    return reduce(lambda df, columns: df.withColumns(columns), steps, rows)


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once, regardless of downstream filters or joins.

    Predicate pushdown inlines a projected expression into the filter, which would re-parse each JSON
    string for every reference. Spark never pushes down a filter on a generator's output.
    """
    return rows.select("*", inline(array(named_struct(**columns))))


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a helper column name that does not collide with any column of ``rows``, ignoring case."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def repartition_small_scan(scan_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small file scan across all cores for expensive per-row work. Large scans are unchanged."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df
        if scan_df.rdd.getNumPartitions() * 2 > num_cores
        else scan_df.repartition(num_cores, *partition_cols)
    )


def repartition_by_text_size(
    scan_df: DataFrame, text_col: str, *partition_cols: str
) -> DataFrame:
    """Like ``repartition_small_scan``, but measures ``text_col`` to balance work that scales with its byte size.

    A high task count does not guarantee an even load: an hour of a feed is concentrated in a few files,
    a row group goes to one task however the file is split, and one more task than there are cores requires
    a second wave. A scan that already keeps all cores busy is returned unchanged.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    if scan_df.rdd.getNumPartitions() * 2 <= num_cores:
        return scan_df.repartition(num_cores, *partition_cols)
    sizes_df = scan_df.select(
        spark_partition_id().alias("task"),
        zeroifnull(octet_length(text_col)).alias("size"),
    )
    partition_sizes = [
        size for _, size in sorted(sizes_df.groupBy("task").sum("size").collect())
    ]
    avg_load = sum(partition_sizes) / num_cores
    if _estimate_max_core_load(partition_sizes, num_cores) <= max(
        avg_load * MAX_SKEW_RATIO, avg_load + MIN_EXCESS_BYTES
    ):
        return scan_df
    return scan_df.repartition(
        num_cores * math.ceil(avg_load / MAX_BYTES_PER_TASK), *partition_cols
    )


def _estimate_max_core_load(partition_sizes: Iterable[int], num_cores: int) -> int:
    """Estimate the maximum load on any core, assuming each task is scheduled on the first free core."""
    loads = [0] * num_cores
    for size in partition_sizes:
        heapq.heapreplace(loads, loads[0] + size)
    return max(loads)


def coalesce_if_single_partition(scan_df: DataFrame) -> DataFrame:
    """Coalesce a scan that already has a single partition, so that the planner can skip downstream shuffles."""
    return scan_df.coalesce(1) if scan_df.rdd.getNumPartitions() == 1 else scan_df
