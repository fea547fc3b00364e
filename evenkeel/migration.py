"""End-to-end migration job (ingest, reconcile, verify) and the cutover readiness check."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, zeroifnull

from evenkeel.feed.admission import get_watermark_messages
from evenkeel.feed.control import ControlRecords, bootstrap
from evenkeel.feed.ingest import ingest_files
from evenkeel.functions.expressions import is_in
from evenkeel.functions.text import table_label
from evenkeel.operators.diff import row_counter_conditions
from evenkeel.operators.frames import union_all
from evenkeel.plans.copies import CopiedTable
from evenkeel.plans.feeds import FeedPlan
from evenkeel.reconcile.destination import adopt_destination, read_destination
from evenkeel.reconcile.passes import run_pass
from evenkeel.reconcile.verdicts import get_passing_mappings
from evenkeel.session import run_concurrently, scratch_scope
from evenkeel.sources.store import Snapshot, TableStore
from evenkeel.verify.gates import evaluate_cutover_readiness, evaluate_verification_gate
from evenkeel.verify.outcomes import finding_records, row_outcomes, table_counters

FINDINGS_TABLE = "verification/findings"
COUNTERS_TABLE = "verification/counters"
CUTOVER_TABLE = "verification/cutover"


def prepare_store(
    store: TableStore,
    plan: FeedPlan,
    destination_paths: Mapping[str, str],
    import_progress: bool = True,
) -> Snapshot:
    """Initialize any destination tables, shadow tables and control records missing from the store."""
    adopt_destination(store, destination_paths)
    return bootstrap(store, plan, import_progress)


def migrate(
    store: TableStore,
    plan: FeedPlan,
    landing_path: str,
    tables: Sequence[CopiedTable],
    destination_paths: Mapping[str, str],
) -> DataFrame:
    """Ingest the landed requests, run one reconciliation pass, and verify the published tables against the source.

    The pass validates each mapping against the destination catalog and skips invalid ones. Every step
    commits to the store and is idempotent, so an interrupted job can simply be restarted; files that
    were already ingested are not read again. Findings and counters are persisted in the store.
    Returns the counters per mapping and table, and whether the mapping was ``reconciled``.
    """
    prepare_store(store, plan, destination_paths)
    ingest_files(store, plan, landing_path)
    pass_result = run_pass(store, plan)

    def compare_table(table: CopiedTable) -> DataFrame:
        return row_outcomes(
            table.with_destination(pass_result.destination(table.label)).pairs(), table
        )

    with scratch_scope(store.spark):
        outcomes_df = union_all(
            run_concurrently(
                store.spark, [partial(compare_table, table) for table in tables]
            )
        )
        commit = store.begin("verify")
        commit.replace(FINDINGS_TABLE, finding_records(outcomes_df))
        commit.replace(COUNTERS_TABLE, table_counters(outcomes_df))
        counters_df = (
            commit.publish()
            .read(COUNTERS_TABLE)
            .withColumn("table_label", table_label())
        )

    expected_df = plan.feeds.withColumn(
        "table_label", explode(lit(sorted({table.label for table in tables})))
    )
    return expected_df.join(counters_df, ["db_name", "table_label"], "left").select(
        "mapping_id",
        "table_label",
        is_in("mapping_id", get_passing_mappings(pass_result.verdicts)).alias(
            "reconciled"
        ),
        *(zeroifnull(name).alias(name) for name in row_counter_conditions()),
    )


def evaluate_cutover(
    store: TableStore,
    plan: FeedPlan,
    requests_df: DataFrame,
    tables: Sequence[CopiedTable],
) -> DataFrame:
    """Evaluate a running migration's cutover readiness from one snapshot of its destinations and control records."""
    snapshot = store.snapshot()
    published_tables = [
        table.with_destination(read_destination(snapshot, plan, table.label))
        for table in tables
    ]
    control = ControlRecords.from_snapshot(snapshot)
    watermarks_df = get_watermark_messages(requests_df, plan)
    return evaluate_cutover_readiness(
        evaluate_verification_gate(plan, published_tables), control, watermarks_df, plan
    )
