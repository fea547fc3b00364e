"""Predefined reconciliation jobs over a dataset directory. Jobs that publish use a new store in scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from evenkeel.feed.changes import TABLE_KEY
from evenkeel.feed.control import ControlRecords, bootstrap
from evenkeel.feed.ingest import ingest
from evenkeel.feed.queries import load_validated_feed
from evenkeel.feed.shadows import (
    Shadows,
    materialize_latest_changes,
    build_shadows_from_changes,
)
from evenkeel.functions.clock import format_clock, parse_clock
from evenkeel.functions.expressions import first_match, is_true, literal
from evenkeel.functions.values import serialize_key
from evenkeel.migration import migrate, prepare_store
from evenkeel.operators.diff import DELETE
from evenkeel.plans.copies import DESTINATION
from evenkeel.reconcile import constraints, progress
from evenkeel.reconcile.live import reconcile_databases, write_to_databases
from evenkeel.reconcile.passes import PassResult, get_pass_history, run_pass, run_passes
from evenkeel.reconcile.resume import resume_feed
from evenkeel.reconcile.verdicts import (
    evaluate_mappings,
    get_passing_mappings,
    unchecked_verdicts,
    verdicts_to_df,
)
from evenkeel.session import materialize, new_scratch_path
from evenkeel.sources import dataset
from evenkeel.sources.database import Database
from evenkeel.sources.dataset import (
    CUSTOMERS,
    HOURLY_CUTOFFS,
    ORDERS,
    SHOP_KEYS,
    Dataset,
)
from evenkeel.sources.export import write_records
from evenkeel.sources.landing import split_by_arrival
from evenkeel.sources.store import TableStore


def migrate_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole migration: ingest the feeds, reconcile every destination, verify it against the source."""
    data = Dataset(spark, data_dir)
    store = TableStore.in_scratch(spark)
    return migrate(
        store,
        data.plan,
        data.path("feed_requests"),
        data.shop_tables(),
        data.paths(DESTINATION),
    )


def reconcile_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically sync each mapping's destination tables with its shadow tables."""
    return _ingest_and_run_pass(Dataset(spark, data_dir), *SHOP_KEYS).report()


def reconciled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customers table after a pass, with its generated column computed instead of copied."""
    data = Dataset(spark, data_dir)
    customers = _ingest_and_run_pass(data, CUSTOMERS).destination(CUSTOMERS)
    return materialize(
        customers.select("db_name", "id", *dataset.CUSTOMER_COLUMNS), "customers"
    )


def reconcile_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the control records after a pass. Success advances the watermarks; failure only updates the error."""
    result = _ingest_and_run_pass(Dataset(spark, data_dir))
    records = ControlRecords.from_snapshot(result.after).of_listed_tables(result.plan)
    watermark_columns = ("reconciled_watermark", "last_success_watermark")
    error_state = first_match(
        (col("new_error").isNotNull(), "new"), (col("last_error").isNotNull(), "kept")
    )
    return records.join(
        verdicts_to_df(result.verdicts, result.plan), list(TABLE_KEY)
    ).select(
        *TABLE_KEY,
        *(
            format_clock(parse_clock(col(name))).alias(name)
            for name in watermark_columns
        ),
        error_state.otherwise("none").alias("error_state"),
        "last_error",
    )


def reconcile_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a pass after each hourly feed batch. A failed pass is recorded and retried after the next batch."""
    data = Dataset(spark, data_dir)
    plan = data.plan
    store = TableStore.in_scratch(spark)
    prepare_store(store, plan, data.paths(DESTINATION), import_progress=False)
    hourly_batches = split_by_arrival(data.requests(), HOURLY_CUTOFFS)
    run_passes(
        store,
        plan,
        len(hourly_batches),
        lambda pass_no: ingest(
            store.begin("ingest"), plan, hourly_batches[pass_no - 1]
        ),
    )
    return get_pass_history(store, plan, ORDERS).withColumnRenamed(
        "rows_after", "order_rows"
    )


def reconcile_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the shop tables up to the feed's last hour, then apply that hour's net changes incrementally."""
    data = Dataset(spark, data_dir)
    store = TableStore.in_scratch(spark)
    bootstrap(store, data.plan)

    def ingest_and_reconcile(requests: DataFrame) -> PassResult:
        ingest(store.begin("ingest"), data.plan, requests, SHOP_KEYS)
        return run_pass(
            store, data.plan, incremental=True, verdicts=unchecked_verdicts(data.plan)
        )

    initial_batch, last_hour_batch = split_by_arrival(
        data.requests(), HOURLY_CUTOFFS[-2:]
    )
    ingest_and_reconcile(initial_batch)
    return ingest_and_reconcile(last_hour_batch).actions()


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shadow rows with a missing parent row, which would cause a pass to fail."""
    data = Dataset(spark, data_dir)
    parent_id = col("value_text").try_cast("bigint").alias("parent_id")
    orphans = constraints.find_orphans(_build_shadows(data), data.plan)
    return orphans.select(
        *TABLE_KEY, "key_text", "column_name", "parent_label", parent_id
    )


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values in the shadow tables that violate the destination's unique constraints."""
    data = Dataset(spark, data_dir)
    return constraints.find_unique_violations(_build_shadows(data), data.plan)


def on_delete_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how deleting closed customers and cancelled orders affects the rows that reference them."""
    delete_conditions = {
        CUSTOMERS: col("status") == "closed",
        ORDERS: col("status") == "cancelled",
    }
    foreign_keys = (
        dataset.CUSTOMER_REFERRER_FK,
        dataset.ORDER_CUSTOMER_FK,
        dataset.ITEM_ORDER_FK,
    )
    return constraints.compute_delete_effects(
        Dataset(spark, data_dir).shop(DESTINATION),
        SHOP_KEYS,
        foreign_keys,
        delete_conditions,
    )


def table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's shadow and destination row counts, error flag and last success time."""
    data = Dataset(spark, data_dir)
    control = ControlRecords.from_mappings(data.plan.mapping_rows)
    return progress.compare_row_counts(
        load_validated_feed(data), data.shop(DESTINATION), control, data.plan
    )


def progress_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's reconciliation lag, pending event count and whether it is cleanly reconciled."""
    data = Dataset(spark, data_dir)
    return progress.audit_progress(
        load_validated_feed(data),
        ControlRecords.from_mappings(data.plan.mapping_rows),
        data.plan,
    )


def _build_shadows(data: Dataset) -> Shadows:
    return build_shadows_from_changes(
        materialize_latest_changes(load_validated_feed(data)), data.plan
    )


def _ingest_and_run_pass(data: Dataset, *preloaded_labels: str) -> PassResult:
    """Ingest the whole feed and run one pass. Only the named destination tables are preloaded with their rows."""
    store = TableStore.in_scratch(data.spark)
    prepare_store(store, data.plan, data.paths(DESTINATION, preloaded_labels))
    ingest(store.begin("ingest"), data.plan, data.requests())
    return run_pass(store, data.plan)
