"""Predefined verification jobs that run against a dataset directory."""

import json
from dataclasses import replace
from datetime import timedelta
from functools import partial
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, zeroifnull

from evenkeel.feed.admission import validate_events, get_watermark_messages
from evenkeel.feed.control import ControlRecords
from evenkeel.feed.shadows import ShadowTimeline
from evenkeel.functions.expressions import all_matches, is_in
from evenkeel.functions.text import table_label
from evenkeel.logs.verification import get_reported_ids
from evenkeel.operators.diff import (
    summarize_diff,
    differences,
    get_value_diffs,
    diff_rows,
    row_counter_conditions,
)
from evenkeel.operators.frames import create_small_df, union_all
from evenkeel.operators.keyed import lookup_by_keys
from evenkeel.operators.lookup import Lookup
from evenkeel.plans.copies import DESTINATION, SIDES, SOURCE, CopiedTable
from evenkeel.replay.scripts import write_scripts
from evenkeel.session import materialize, run_concurrently, new_scratch_path
from evenkeel.sources import dataset
from evenkeel.sources.database import Database
from evenkeel.sources.dataset import (
    CUSTOMERS,
    ORDER_COLUMNS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    SHOP_KEYS,
    Dataset,
)
from evenkeel.sources.export import export_table, write_records
from evenkeel.sources.store import TableStore
from evenkeel.verify import catalog, gates, repair, scans
from evenkeel.verify.catalog import TABLE_NAME
from evenkeel.verify.diagnosis import diagnose
from evenkeel.verify.digests import compare_digests, diff_by_hash, compare_table_digests
from evenkeel.verify.repair_scripts import build_repair_statements
from evenkeel.verify.shards import SHARD_KEY, Shards, read_sharded

SHARD_COUNT = 8

TABLE_FILTERS = {}
LIVE_CUTOFFS = (
    *(
        dataset.FEED_START + timedelta(hours=4, minutes=minute)
        for minute in range(10, 120, 10)
    ),
    None,
)

_JOB_RESULT_COLUMNS = (
    "db_name",
    "status",
    "error_code",
    "findings",
    "affected_tables",
    "rows_checked",
    "job_status",
)


def compare_table_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match source and destination tables in each database and flag unmatched tables."""
    return _table_pairs(spark, data_dir).select(
        *TABLE_NAME, "status", "destination_label"
    )


def filter_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables selected for verification by each filter in ``TABLE_FILTERS``."""
    matching_filters = all_matches(
        *((table_filter.keeps(), name) for name, table_filter in TABLE_FILTERS.items())
    )
    return _table_pairs(spark, data_dir).select(
        explode(matching_filters).alias("filter_name"), *TABLE_NAME, "status"
    )


def comparable_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source and destination column type pairs and whether each pair is comparable."""
    return catalog.get_type_pairs(_table_pairs(spark, data_dir))


def key_collation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that text key columns have compatible collations in the source and destination."""
    return catalog.key_collations(_table_pairs(spark, data_dir))


def comparable_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's key and comparison columns, and whether it supports row-level verification."""
    schemas_df = catalog.compare_table_schemas(
        _table_pairs(spark, data_dir).filter(col("status") == catalog.VERIFIED)
    )
    return schemas_df.select(
        *TABLE_NAME, "key_columns", "compared_columns", "row_verifiable"
    )


def verify_schema_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare table lists and column definitions for all databases without reading table data."""
    findings_df = catalog.get_schema_findings(
        catalog.compare_table_schemas(_table_pairs(spark, data_dir))
    )
    return write_records(findings_df, new_scratch_path(spark, "findings"))


def verify_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail each mapping: all its tables were checked, they hold rows and nothing differs."""
    data = Dataset(spark, data_dir)
    return gates.evaluate_verification_gate(data.plan, data.shop_tables())


def cutover_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether each database is ready for cutover and write the result with its reasons."""
    data = Dataset(spark, data_dir)
    plan = data.plan
    gate_df = gates.evaluate_verification_gate(plan, data.shop_tables())
    control = ControlRecords.from_mappings(plan.mapping_rows)
    readiness_df = gates.evaluate_cutover_readiness(
        gate_df, control, get_watermark_messages(data.requests(), plan), plan
    )
    written_df = write_records(readiness_df, new_scratch_path(spark, "cutover"))
    return written_df.select(
        "mapping_id",
        "received_watermark",
        "drained",
        "tables_clean",
        "verified",
        "ready",
    )


def row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and destination orders by key and return both values for each mismatch."""
    return get_value_diffs(
        Dataset(spark, data_dir).copied(ORDERS).pairs(), ["db_name", "id"]
    )


def row_diff_by_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same result as ``row_diff``, joining only row hashes and then fetching the mismatched rows."""
    table = Dataset(spark, data_dir).copied(ORDERS)
    return get_value_diffs(
        diff_by_hash(*map(table.read, SIDES), table.row_key), ["db_name", "id"]
    )


def row_diff_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and destination order items by composite key and list the keys of mismatched rows."""
    pairs_df = Dataset(spark, data_dir).copied(ORDER_ITEMS).pairs()
    return differences(pairs_df).select(
        "db_name", *SHOP_KEYS[ORDER_ITEMS], "kind", "mismatching_columns"
    )


def typed_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payments across different source and destination types, ignoring representation-only differences."""
    pairs_df = Dataset(spark, data_dir).copied(PAYMENTS).pairs()
    return differences(pairs_df).select("payment_id", "kind", "mismatching_columns")


def verify_and_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a stored copy of the destination's shop tables from the source, then verify it again."""
    data = Dataset(spark, data_dir)
    return repair.repair_stored_tables(
        TableStore.in_scratch(spark), data.shop_tables(), data.paths(DESTINATION)
    )


def repair_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair payments using the destination's column types, leaving equivalent values unchanged."""
    table = Dataset(spark, data_dir).copied(PAYMENTS)
    plan_df = materialize(repair.plan_repair(table), "repair-plan")
    repaired_df = materialize(repair.apply_repair(table, plan_df), "payments")
    columns = "attempt_no captured fee_rate amount payer_ref details booked_at flag_bits risk_score load_batch".split()
    result_df = repaired_df.join(
        plan_df.select("payment_id", "action"), "payment_id", "left"
    ).fillna("none", "action")
    return result_df.select("payment_id", "action", *columns)


def repair_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a single-transaction SQL repair script for each database with differences."""
    data = Dataset(spark, data_dir)
    statements_df = materialize(
        build_repair_statements(data.catalog(), data.all_tables()), "steps"
    )
    write_scripts(
        statements_df,
        {"repair": "step_no"},
        new_scratch_path(spark, "scripts"),
        owner="db_name",
    )
    return statements_df


def diagnose_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the root cause of each mismatched shop row as the feed, a pending pass or the destination."""
    data = Dataset(spark, data_dir)
    plan = data.plan
    control = ControlRecords.from_mappings(data.plan.mapping_rows)
    causes_df = diagnose(
        validate_events(data.requests(), plan), control, plan, data.shop_tables()
    )
    return write_records(causes_df, new_scratch_path(spark, "diagnoses"))


def shard_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each database's orders into equal-width ID ranges and count the rows per shard."""
    orders_df = Dataset(spark, data_dir).rows(SOURCE, ORDERS).select("db_name", "id")
    sizes_df = Shards.equal_width(orders_df, "id", SHARD_COUNT).sizes(orders_df)
    return sizes_df.withColumnsRenamed({"start_key": "start_id", "end_key": "end_id"})


def shard_bounds_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split payments into equal-width UUID key ranges and count the rows per shard."""
    payments_df = (
        Dataset(spark, data_dir).rows(SOURCE, PAYMENTS).select("db_name", "payment_id")
    )
    # Add a null-key row so that an empty table still produces one shard.
    null_key_df = create_small_df(
        spark, [{"db_name": dataset.PAYMENTS_DATABASE}], "db_name string"
    )
    return (
        Shards.equal_width(
            union_all([payments_df, null_key_df]), "payment_id", SHARD_COUNT
        )
        .sizes(payments_df)
        .drop("db_name")
    )


def balanced_shard_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split payments into ranges with roughly equal row counts to handle key skew."""
    payments_df = (
        Dataset(spark, data_dir).rows(SOURCE, PAYMENTS).select("db_name", "payment_id")
    )
    sizes_df = Shards.equal_size(
        payments_df, "payment_id", SHARD_COUNT, dataset.PAYMENTS_DATABASE
    ).sizes(payments_df)
    total_rows = (
        F.sum("source_rows").over(Window.partitionBy("db_name")).alias("total_rows")
    )
    return sizes_df.select(
        "shard_no", total_rows, "start_key", "end_key", "source_rows"
    )


def shard_row_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order item comparison results per ``order_id`` range; shard 0 holds each database's totals."""
    table = Dataset(spark, data_dir).copied(ORDER_ITEMS)
    shards = Shards.equal_width(table.read(SOURCE), "order_id", SHARD_COUNT)
    counters = {
        name: count_if(condition)
        for name, condition in row_counter_conditions().items()
    }
    counts_df = shards.summarize(
        table.pairs().select(*table.row_key, "kind"), **counters
    )
    exploded_df = counts_df.withColumn("shard_no", explode(array("shard_no", lit(0))))
    return exploded_df.groupBy("db_name", "shard_no").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in counters)
    )


def sharded_database_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each database's orders in parallel by ID range, selecting only the required columns.

    If ``spark.evenkeel.source.url`` is set, read directly from the mapped databases. Otherwise,
    fall back to the dataset's source table and apply the same ranges.
    """
    data = Dataset(spark, data_dir)
    if server := Database.from_session(spark, SOURCE):
        databases = [mapping.db_name for mapping in data.plan.mappings.values()]
        orders_df, shards = read_sharded(
            spark, server, databases, ORDERS, "id", ["total_cents"], SHARD_COUNT
        )
    else:
        orders_df = data.rows(SOURCE, ORDERS).select("db_name", "id", "total_cents")
        shards = Shards.equal_width(orders_df, "id", SHARD_COUNT)
    aggregations = {
        "rows_read": count("*"),
        "first_id": F.min("id"),
        "last_id": F.max("id"),
        "total_cents": F.sum("total_cents"),
    }
    stats_df = shards.summarize(orders_df, **aggregations).fillna(
        0, ["rows_read", "total_cents"]
    )
    return stats_df.select("db_name", "shard_no", *aggregations, "range_condition")


def keyset_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a keyset pagination index for order items, with a resume cursor for each page."""
    items_df = Dataset(spark, data_dir).rows(SOURCE, ORDER_ITEMS)
    return scans.build_page_index(
        items_df, ["db_name"], SHOP_KEYS[ORDER_ITEMS], quantity=F.sum("quantity")
    )


def scan_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report running totals for the order item comparison after every 10,000 source rows."""
    pairs_df = Dataset(spark, data_dir).copied(ORDER_ITEMS).pairs()
    return scans.build_progress_reports(pairs_df, ["db_name", *SHOP_KEYS[ORDER_ITEMS]])


def point_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the current source and destination rows for orders reported by earlier verification runs."""
    data = Dataset(spark, data_dir)
    ids_df = Lookup.of(get_reported_ids(data.logs(), ORDERS)).hinted
    return _union_sides(
        {
            side: data.rows(side, ORDERS).join(ids_df, ["db_name", "id"], "left_semi")
            for side in SIDES
        }
    )


def raw_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export source and destination orders as JSON records without precision loss, then read them back."""
    data = Dataset(spark, data_dir)
    path = new_scratch_path(spark, "export")
    tables = {side: {ORDERS: data.rows(side, ORDERS)} for side in SIDES}
    export_tasks = [
        partial(export_table, tables, side, "public", "orders", path, enabled=True)
        for side in SIDES
    ]
    return _union_sides(dict(zip(SIDES, run_concurrently(spark, export_tasks))))


def snapshot_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and destination digests of each shop table to check equality without a row-level join."""
    return compare_table_digests(Dataset(spark, data_dir).shop_tables())


def shard_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key ranges with mismatched order items by comparing digests, without a row-level join."""
    table = Dataset(spark, data_dir).copied(ORDER_ITEMS)
    shards = Shards.equal_width(table.read(SOURCE), "order_id", SHARD_COUNT)
    comparison_df = compare_digests(
        *(shards.place(table.read(side)) for side in SIDES), SHARD_KEY
    )
    return comparison_df.select(
        *SHARD_KEY, "source_rows", "destination_rows", "is_equal"
    )


def _table_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.match_tables(Dataset(spark, data_dir).catalog())


def _with_shadow_destination(
    table: CopiedTable, timeline: ShadowTimeline, start_index: int
) -> CopiedTable:
    """Return the table with a shadow destination that advances by one cutoff on each attempt."""

    def reread_rows(side: str, attempt: int, keys_df: DataFrame) -> DataFrame:
        return (
            timeline.at(start_index + attempt, keys_df)
            if side == DESTINATION
            else lookup_by_keys(table.read(side), keys_df)
        )

    return replace(
        table.with_destination(timeline.at(start_index)), read_again=reread_rows
    )


def _union_sides(orders: dict[str, DataFrame]) -> DataFrame:
    side_dfs = (
        df.select(lit(side).alias("side"), "db_name", "id", *ORDER_COLUMNS)
        for side, df in orders.items()
    )
    return union_all(side_dfs)
