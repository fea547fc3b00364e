"""Key-ordered table scans: keyset pagination and running totals for comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, least, lit, struct

from evenkeel.functions.expressions import column, in_range
from evenkeel.operators.diff import summarize_diff, row_counter_conditions
from evenkeel.operators.running import add_row_numbers, add_running_sums
from evenkeel.session import materialize

PAGE_SIZE = 1000
REPORT_INTERVAL_ROWS = 10_000


def build_page_index(
    df: DataFrame,
    group_cols: Sequence[str],
    key: Sequence[str],
    page_size: int = PAGE_SIZE,
    **aggregates: Column,
) -> DataFrame:
    """Return one row per page of each group, with its first and last key, ``row_count`` and any ``aggregates``.

    Pass a page's last key to ``read_page`` as the cursor to fetch the next page.
    """
    key_struct = struct(*map(column, key))
    numbered = add_row_numbers(df, group_cols, key, "_row_no")
    pages = numbered.groupBy(
        *group_cols, F.expr(f"(_row_no - 1) div {page_size} + 1").alias("page_no")
    ).agg(
        F.min(key_struct).alias("first"),
        F.max(key_struct).alias("last"),
        count("*").alias("row_count"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    bound_cols = (
        col(bound)[name].alias(f"{bound}_{name}")
        for bound in ("first", "last")
        for name in key
    )
    return pages.select(*group_cols, "page_no", *bound_cols, "row_count", *aggregates)


def read_page(
    df: DataFrame,
    key: Sequence[str],
    after: Sequence[object] | None = None,
    start: object = None,
    end: object = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the page following the ``after`` cursor in key order, with the first key column in [start, end).

    The cursor is also applied as a simple bound on the first key column, because the struct
    comparison is not pushed down to the scan.
    """
    leading_col = column(key[0])
    key_cols = [column(name) for name in key]
    if after is not None:
        cursor_items = zip(key, after, strict=True)
        cursor = struct(
            *(
                lit(value).cast(df.schema[name].dataType).alias(name)
                for name, value in cursor_items
            )
        )
        df = df.filter((leading_col >= after[0]) & (struct(*key_cols) > cursor))
    return (
        df.filter(in_range(leading_col, start, end)).orderBy(*key_cols).limit(page_size)
    )


def build_progress_reports(
    pairs: DataFrame, order_cols: Sequence[str], every: int = REPORT_INTERVAL_ROWS
) -> DataFrame:
    """Return running totals at intervals of ``every`` source rows in key order. The final report covers all keys."""
    is_source_row = row_counter_conditions()["num_verified"]
    diff_kinds = materialize(pairs.select(*order_cols, "kind"))
    num_reports = max(1, -(-diff_kinds.filter(is_source_row).count() // every))
    running_counts = add_running_sums(
        diff_kinds, [], order_cols, {"seen": is_source_row.cast("int")}
    )
    preceding_count = col("seen") - is_source_row.cast("int")
    report_no = least(
        call_function("div", preceding_count, lit(every)) + 1, lit(num_reports)
    ).alias("report_no")
    final_report = pairs.sparkSession.range(num_reports, num_reports + 1).toDF(
        "report_no"
    )
    report_rows = running_counts.select(report_no, "kind").unionByName(
        final_report, allowMissingColumns=True
    )

    counters = {name: col(name) for name in row_counter_conditions()}
    interval_counts = materialize(summarize_diff(report_rows, "report_no")).withColumn(
        "new_rows", col("num_verified")
    )
    running_totals = add_running_sums(interval_counts, [], ["report_no"], counters)
    return running_totals.withColumn("is_final", col("report_no") == num_reports)
