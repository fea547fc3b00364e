"""Report how far reconciliation lags behind the change feed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    max_by,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from evenkeel.feed.changes import ARRIVAL_ORDER, TABLE_KEY, get_accepted_changes
from evenkeel.feed.control import ControlRecords
from evenkeel.feed.messages import UPSERT
from evenkeel.functions.clock import parse_clock, millis_between
from evenkeel.functions.expressions import is_true
from evenkeel.plans.feeds import FeedPlan
from evenkeel.reconcile.destination import destination_sizes
from evenkeel.session import materialize


def get_table_progress(control: ControlRecords, plan: FeedPlan) -> DataFrame:
    """Flag each listed table as ``is_clean`` if it last succeeded at the reconciled watermark, with no error since."""
    at_cursor = is_true(parse_clock(col("last_success_watermark")) == col("cursor"))
    records = plan.join_per_mapping(plan.listed, control.cursors()).join(
        control.tables, list(TABLE_KEY), "left"
    )
    return records.select(
        *TABLE_KEY, (at_cursor & col("last_error").isNull()).alias("is_clean")
    )


def get_stream_progress(control: ControlRecords, messages: DataFrame) -> DataFrame:
    """Return each mapping's ``reconciled`` and ``received`` watermarks; the latter includes messages not yet stored."""
    stored_watermarks = control.streams.select(
        "mapping_id",
        parse_clock(col("received_watermark")).alias("watermark"),
        parse_clock(col("reconciled_watermark")).alias("reconciled"),
    )
    all_watermarks = stored_watermarks.unionByName(
        messages.select("mapping_id", "watermark"), allowMissingColumns=True
    )
    return all_watermarks.groupBy("mapping_id").agg(
        F.max("watermark").alias("received"), F.max("reconciled").alias("reconciled")
    )


def audit_progress(
    validated_events: DataFrame, control: ControlRecords, plan: FeedPlan
) -> DataFrame:
    """Report ``lag_ms``, ``pending_events`` and ``cleanly_reconciled`` for each mapping and listed table."""
    received = col("received")
    reconciled = col("reconciled")
    is_pending = col("event_pos").isNotNull() & ~is_true(
        col("commit_time") <= col("cursor")
    )
    event_stats = materialize(
        plan.join_per_mapping(validated_events.filter("accepted"), control.cursors())
        .groupBy(*TABLE_KEY)
        .agg(
            count_if(is_pending).alias("pending_events"),
            F.max("watermark").alias("watermark"),
        )
    )
    return (
        plan.join_per_mapping(
            get_table_progress(control, plan), get_stream_progress(control, event_stats)
        )
        .join(event_stats, list(TABLE_KEY), "left")
        .select(
            *TABLE_KEY,
            millis_between(reconciled, received).alias("lag_ms"),
            zeroifnull("pending_events").alias("pending_events"),
            (is_true(received == reconciled) & col("is_clean")).alias(
                "cleanly_reconciled"
            ),
        )
    )


def compare_row_counts(
    validated_events: DataFrame,
    destination: Mapping[str, DataFrame],
    control: ControlRecords,
    plan: FeedPlan,
) -> DataFrame:
    """Report shadow and destination row counts, error flag and last success time per mapping and listed table."""
    # Changes with a null key are not deduplicated: each upsert appends a row and each delete is a no-op.
    keyless_event_id = when(col("key").isNull(), struct(*ARRIVAL_ORDER))
    shadow_counts = (
        get_accepted_changes(validated_events)
        .groupBy(*TABLE_KEY, "key", keyless_event_id)
        .agg(max_by("op", struct(*ARRIVAL_ORDER)).alias("op"))
        .groupBy(*TABLE_KEY)
        .agg(count_if(col("op") == UPSERT).alias("shadow_rows"))
    )
    return (
        plan.listed.join(control.tables, list(TABLE_KEY), "left")
        .join(shadow_counts, list(TABLE_KEY), "left")
        .join(
            destination_sizes(destination, plan, "real_rows"), list(TABLE_KEY), "left"
        )
        .select(
            *TABLE_KEY,
            zeroifnull("shadow_rows").alias("shadow_rows"),
            zeroifnull("real_rows").alias("real_rows"),
            col("last_error").isNotNull().alias("has_error"),
            unix_seconds("last_success_at").alias("last_success_seconds"),
        )
    )
