"""Feed workload metrics: delivery lag, churn and hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    substring_index,
    timestamp_micros,
    unix_seconds,
    xxhash64,
)

from evenkeel.feed.changes import TABLE_KEY, get_accepted_changes, get_keyed_row_changes
from evenkeel.functions.clock import (
    timestamp_to_clock,
    parse_clock,
    format_instant,
    millis_between,
)
from evenkeel.functions.expressions import is_true
from evenkeel.functions.values import serialize_key
from evenkeel.operators.frames import with_columns_no_pushdown
from evenkeel.plans.feeds import FeedPlan
from evenkeel.session import materialize

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# The rank error is at most 1 / 1000 of the event count.
_PERCENTILE_ACCURACY = 1000
# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14
_HOUR_US = 3_600_000_000


def compute_delivery_lag(validated_df: DataFrame, plan: FeedPlan) -> DataFrame:
    """Compute commit-to-arrival lag statistics per mapping and table for changes after the initial scan."""
    commit_time = col("committed")
    cursors_df = plan.feeds.select(
        "mapping_id", parse_clock(col("starting_cursor")).alias("cursor")
    )
    changes_df = with_columns_no_pushdown(
        get_accepted_changes(validated_df), committed=col("commit_time")
    )
    return (
        plan.join_per_mapping(changes_df, cursors_df)
        .filter(commit_time.isNotNull() & ~is_true(commit_time <= col("cursor")))
        .withColumn(
            "lag_ms",
            millis_between(commit_time, timestamp_to_clock(col("received_at"))),
        )
        .groupBy(*TABLE_KEY)
        .agg(
            count("*").alias("event_count"),
            F.max("lag_ms").alias("max_ms"),
            percentile_approx(
                "lag_ms", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
            ).alias("percentiles"),
        )
        .withColumns(
            {name: get("percentiles", index) for index, name in enumerate(PERCENTILES)}
        )
        .drop("percentiles")
    )


def compute_churn(validated_df: DataFrame) -> DataFrame:
    """Count events and approximate distinct keys per mapping, table and UTC hour, with a rollup in period ``all``."""
    hourly_df = (
        get_keyed_row_changes(validated_df)
        .groupBy(*TABLE_KEY, floor(unix_seconds("received_at") / 3600).alias("hour"))
        .agg(
            count("*").alias("events"),
            hll_sketch_agg(xxhash64("key"), _SKETCH_BITS).alias("keys"),
        )
    )
    hour_label = substring_index(
        format_instant(timestamp_micros(col("hour") * _HOUR_US)), ":", 1
    )
    return (
        hourly_df.withColumn("period", explode(array(hour_label, lit("all"))))
        .groupBy(*TABLE_KEY, "period")
        .agg(
            F.sum("events").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("keys")).alias("distinct_keys"),
        )
    )


def find_hot_keys(
    validated_df: DataFrame, plan: FeedPlan, min_share: float = 0.01
) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of their mapping's events, with exact counts."""
    key_counts_df = materialize(
        get_keyed_row_changes(validated_df)
        .groupBy(*TABLE_KEY, "key")
        .agg(count("*").alias("events"))
    )
    mapping_counts_df = key_counts_df.groupBy("mapping_id").agg(
        F.sum("events").alias("mapping_events")
    )
    return (
        plan.join_per_mapping(key_counts_df, mapping_counts_df)
        .filter(
            col("events")
            >= col("mapping_events") * lit(min_share).cast("decimal(10,9)")
        )
        .select(
            *TABLE_KEY,
            serialize_key(col("key")).alias("key_text"),
            "mapping_events",
            "events",
        )
    )
