"""Reprocess quarantined requests after the definition that caused their rejection has been fixed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from evenkeel.feed.changes import REQUEST_SEQ_COLUMN
from evenkeel.feed.ingest import QUARANTINE_TABLE, REJECTION_COLUMNS, ingest
from evenkeel.feed.shadows import redefine_shadows, get_shadow_table_name
from evenkeel.operators.frames import create_empty_df, union_all
from evenkeel.operators.keyed import DELETED
from evenkeel.plans.feeds import FeedPlan
from evenkeel.sources.store import Snapshot, TableStore


def redrive(store: TableStore, plan: FeedPlan) -> DataFrame:
    """Migrate the shadow tables to the plan's definitions and revalidate every quarantined request.

    Requests that now pass are merged at their original arrival position, so they never overwrite a later
    change, and are removed from quarantine in the same commit. The rest stay quarantined with their current
    rejection reason. Returns one row per request with a ``recovered`` flag, the ``error_code`` if it still
    fails, and the number of current shadow rows and tombstones that originate from it. The operation is
    idempotent and does not read the feed.
    """
    before = after = redefine_shadows(store, plan)
    if before.has_data(QUARANTINE_TABLE):
        commit = before.begin("redrive")
        quarantine_df = before.read(QUARANTINE_TABLE)
        commit.replace(QUARANTINE_TABLE, quarantine_df.limit(0))
        after = ingest(commit, plan, quarantine_df.drop(*REJECTION_COLUMNS))
    retried_df = _read_quarantine_reasons(before).select("request_seq")

    shadow_dfs = (
        after.latest(get_shadow_table_name(table)).selectExpr(
            f"{REQUEST_SEQ_COLUMN} AS request_seq", DELETED
        )
        for table in plan.tables
    )
    lineage = union_all(
        [
            create_empty_df(store.spark, f"request_seq bigint, {DELETED} boolean"),
            *shadow_dfs,
        ]
    )
    count_exprs = {
        "rows_written": count_if(~col(DELETED)),
        "keys_deleted": count_if(DELETED),
    }
    lineage = lineage.join(retried_df, "request_seq", "left_semi").groupBy(
        "request_seq"
    )
    lineage = lineage.agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    report_df = retried_df.join(
        _read_quarantine_reasons(after), "request_seq", "left"
    ).join(lineage, "request_seq", "left")
    recovered = col("error_code").isNull().alias("recovered")
    return report_df.select(
        "request_seq", recovered, "error_code", *count_exprs
    ).fillna(0, list(count_exprs))


def _read_quarantine_reasons(snapshot: Snapshot) -> DataFrame:
    if not snapshot.has_data(QUARANTINE_TABLE):
        return create_empty_df(
            snapshot.store.spark, "request_seq bigint, error_code string"
        )
    return snapshot.read(QUARANTINE_TABLE).select("request_seq", "error_code")
