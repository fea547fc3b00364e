"""Audit the impact of duplicate deliveries and find rejected changes that were never redelivered."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from evenkeel.feed.changes import (
    ARRIVAL_ORDER,
    ROW_KEY,
    TABLE_KEY,
    get_keyed_row_changes,
)
from evenkeel.feed.control import ControlRecords
from evenkeel.feed.messages import UPSERT
from evenkeel.functions.clock import format_clock
from evenkeel.functions.expressions import any_of, first_match, is_true
from evenkeel.functions.values import serialize_key
from evenkeel.operators.frames import create_small_df
from evenkeel.plans.feeds import FeedPlan
from evenkeel.plans.tables import FeedTable

_COUNT_COLUMNS = [
    "event_count",
    "repeats",
    "rows_with",
    "rows_without",
    "differing_keys",
]


def audit_redelivery(
    validated_df: DataFrame, plan: FeedPlan, control: ControlRecords
) -> DataFrame:
    """Compare the state of each keyed shadow table with and without duplicate events.

    A duplicate has the same key, operation and commit time as an earlier event. The ``outcome`` is
    ``defective`` if any row differs, ``operator_action`` if none does but the table has a stored
    error, and ``harmless`` otherwise.
    """
    version = struct(
        *ARRIVAL_ORDER, when(col("op") == UPSERT, col("cells")).alias("row")
    )
    deliveries_df = (
        get_keyed_row_changes(validated_df)
        .withColumn("version", version)
        .groupBy(*ROW_KEY, "op", "commit_time")
        .agg(
            count("*").alias("events"),
            F.min("version").alias("first"),
            F.max("version").alias("last"),
        )
    )
    has_commit_time = col("commit_time").isNotNull()
    key_stats_df = deliveries_df.groupBy(*ROW_KEY).agg(
        F.sum("events").alias("events"),
        F.sum(when(has_commit_time, col("events") - 1)).alias("repeats"),
        F.max("last")["row"].alias("row_with"),
        F.max(when(has_commit_time, col("first")).otherwise(col("last")))["row"].alias(
            "row_without"
        ),
    )
    is_mismatch = first_match(
        (col("row_with").eqNullSafe(col("row_without")), False),
        (col("row_with").isNull() | col("row_without").isNull(), True),
        *((plan.is_of(table), _rows_differ(table)) for table in plan.tables),
    )
    table_stats_df = key_stats_df.groupBy(*TABLE_KEY).agg(
        F.sum("events").alias("event_count"),
        F.sum("repeats").alias("repeats"),
        count("row_with").alias("rows_with"),
        count("row_without").alias("rows_without"),
        count_if(is_mismatch).alias("differing_keys"),
    )
    keyed_tables = (
        {"mapping_id": mapping_id, "table_label": table.label}
        for table in plan.tables
        if table.key
        for mapping_id in table.constraints
    )
    outcome = first_match(
        (col("differing_keys") > 0, "defective"),
        (col("last_error").isNotNull(), "operator_action"),
    ).otherwise("harmless")
    return (
        create_small_df(
            plan.spark, keyed_tables, "mapping_id string, table_label string"
        )
        .join(table_stats_df, list(TABLE_KEY), "left")
        .fillna(0, _COUNT_COLUMNS)
        .join(control.tables, list(TABLE_KEY), "left")
        .select(*TABLE_KEY, *_COUNT_COLUMNS, outcome.alias("outcome"))
    )


def find_lost_changes(validated_df: DataFrame) -> DataFrame:
    """Return the keys whose latest change by commit time appears only in rejected requests.

    A single invalid event causes its entire request to be rejected. Unless the sender retries, the shadow
    table stays stale for every key in that request. Each result row includes the request to look up in
    quarantine and the latest accepted commit time for the key.
    """
    accepted = col("accepted")
    commit_time = col("commit_time")
    is_valid_event = col("event_error").isNull() & (
        col("source_database") == col("db_name")
    )
    latest_rejected = F.max(
        when(~accepted, struct(commit_time, *ARRIVAL_ORDER, "op", "error_code"))
    )
    latest_df = (
        validated_df.filter(
            is_valid_event & col("key").isNotNull() & commit_time.isNotNull()
        )
        .groupBy(*TABLE_KEY, "key")
        .agg(
            latest_rejected.alias("lost"),
            F.max(when(accepted, commit_time)).alias("applied"),
        )
    )
    return latest_df.filter(
        col("lost").isNotNull() & ~is_true(col("lost.commit_time") <= col("applied"))
    ).select(
        *TABLE_KEY,
        serialize_key(col("key")).alias("key_text"),
        *(
            col("lost")[name].alias(name)
            for name in (*ARRIVAL_ORDER, "op", "error_code")
        ),
        format_clock(col("lost.commit_time")).alias("commit_time"),
        format_clock(col("applied")).alias("accepted_commit_time"),
    )


def _rows_differ(table: FeedTable) -> Column:
    """Check whether two unequal rows still differ when the destination's generated columns are ignored."""
    if not table.mappings_by(lambda constraints: constraints.generated):
        return lit(True)
    return any_of(
        ~cell.value("row_with").eqNullSafe(cell.value("row_without"))
        & ~table.is_generated(name)
        for name, cell in table.cells.items()
    )
