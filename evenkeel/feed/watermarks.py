"""Reports on watermark progress, late events and initial scan completion.

A watermark asserts that no change with an earlier commit time will follow. It only tracks
progress: late events are applied like any other, and an older watermark is ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    min_by,
    struct,
    unix_micros,
    when,
)

from evenkeel.feed.admission import one_per_request
from evenkeel.feed.changes import ARRIVAL_ORDER, TABLE_KEY
from evenkeel.functions.clock import format_clock, parse_clock, millis_between
from evenkeel.functions.expressions import is_true
from evenkeel.operators.running import add_preceding_max
from evenkeel.plans.feeds import FeedPlan
from evenkeel.session import materialize


def summarize_watermark_progress(messages_df: DataFrame, plan: FeedPlan) -> DataFrame:
    """Count watermark ``messages`` and ``advances`` per mapping, and find the longest gap between advances.

    A message advances the feed if its watermark exceeds all earlier ones. ``messages_df`` is scanned repeatedly.
    """
    watermark = col("watermark")
    # Break ties by earliest request, since that one advanced the feed. The max struct is then the latest advance.
    sort_key = when(
        watermark.isNotNull(),
        struct(watermark, bitwise_not("request_seq"), "received_at"),
    )
    with_previous_df = add_preceding_max(
        messages_df, ["mapping_id"], ["request_seq"], {"previous": sort_key}
    )
    is_advance = watermark.isNotNull() & ~is_true(
        watermark <= col("previous.watermark")
    )
    gap_us = unix_micros("received_at") - unix_micros("previous.received_at")
    progress_df = with_previous_df.groupBy("mapping_id").agg(
        count("*").alias("messages"),
        count_if(is_advance).alias("advances"),
        F.max(when(is_advance, gap_us)).alias("longest_gap_us"),
    )
    return (
        plan.feeds.select("mapping_id")
        .join(progress_df, "mapping_id", "left")
        .fillna(0, ["messages", "advances"])
    )


def find_late_events(validated_df: DataFrame) -> DataFrame:
    """Return accepted events whose commit time is at or below a watermark already received on their feed."""
    timeline_df = materialize(
        validated_df.filter("accepted").select(
            *ARRIVAL_ORDER, *TABLE_KEY, "commit_time", "watermark"
        )
    )
    current_watermark = col("standing")
    commit_time = col("commit_time")
    return (
        add_preceding_max(
            timeline_df, ["mapping_id"], ["request_seq"], {"standing": col("watermark")}
        )
        .filter(commit_time <= current_watermark)
        .select(
            *ARRIVAL_ORDER,
            *TABLE_KEY,
            format_clock(commit_time).alias("commit_time"),
            format_clock(current_watermark).alias("standing_watermark"),
            millis_between(commit_time, current_watermark).alias("behind_ms"),
        )
    )


def summarize_scan_completion(validated_df: DataFrame, plan: FeedPlan) -> DataFrame:
    """Find each mapping's first watermark at or above its starting cursor, and count events before and after it."""
    accepted_df = one_per_request(validated_df).filter("accepted")
    requests_df = materialize(
        accepted_df.select(
            "mapping_id", "request_seq", "received_at", "watermark", "event_count"
        )
    )
    completions_df = (
        plan.with_feed(requests_df, "mapping_id", "starting_cursor")
        .filter(col("watermark") >= parse_clock(col("starting_cursor")))
        .groupBy("mapping_id")
        .agg(
            F.min("request_seq").alias("completed_seq"),
            min_by("received_at", "request_seq").alias("completed_at"),
        )
    )
    is_after_scan = is_true(col("request_seq") > col("completed_seq"))
    event_counts_df = (
        plan.join_per_mapping(requests_df, completions_df)
        .groupBy("mapping_id")
        .agg(
            F.sum(when(~is_after_scan, col("event_count"))).alias("scan_events"),
            F.sum(when(is_after_scan, col("event_count"))).alias("later_events"),
        )
    )
    feeds_df = plan.join_per_mapping(plan.feeds.select("mapping_id"), completions_df)
    return plan.join_per_mapping(feeds_df, event_counts_df).fillna(
        0, ["scan_events", "later_events"]
    )
