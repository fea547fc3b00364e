"""Diagnostic reports on each validation stage, for troubleshooting a producer's rejected requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    count,
    explode,
    inline,
    inline_outer,
    lit,
    map_keys,
    transform,
    when,
)

from evenkeel.feed.admission import one_per_request
from evenkeel.feed.changes import ARRIVAL_ORDER, TABLE_KEY
from evenkeel.feed.messages import UPSERT, read_bodies, read_events
from evenkeel.functions.expressions import first_match, is_true, named_struct
from evenkeel.functions.variants import restore_numbers


def request_kinds(requests_df: DataFrame) -> DataFrame:
    """Classify each request as ``resolved``, ``row_batch`` or ``invalid`` without inspecting its events."""
    kind = first_match(
        (col("body_error").isNotNull(), "invalid"),
        (col("resolved").isNotNull(), "resolved"),
    )
    error_code = col("body_error").alias("error_code")
    return read_bodies(requests_df).select(
        "request_seq",
        kind.otherwise("row_batch").alias("kind"),
        error_code,
        "resolved",
        "event_count",
    )


def extract_event_headers(requests_df: DataFrame) -> DataFrame:
    """Return the table and operation of every event in a row batch, or its parse error."""
    events_df = read_events(read_bodies(requests_df)).select(
        "request_seq", inline_outer("events")
    )
    events_df = events_df.filter(col("event_pos").isNotNull())
    events_df = events_df.withColumnsRenamed(
        {"source_database": "db_name", "event_error": "error_code"}
    )
    header_names = ("db_name", "schema_name", "table_name", "op")
    header_columns = (
        when(col("error_code").isNull(), col(name)).alias(name) for name in header_names
    )
    return events_df.select(*ARRIVAL_ORDER, *header_columns, "error_code")


def resolve_batch_routes(validated_df: DataFrame) -> DataFrame:
    """Return the mapping and table of every well-formed row batch, or its routing error."""
    stage = col("stage")
    is_unroutable = is_true(stage.isin("mapping", "route"))
    route_columns = {
        "table_label": when(col("accepted") | (stage == "store"), col("table_label")),
        "error_code": when(is_unroutable, col("error_code")),
        "error_pos": when(is_unroutable, col("error_pos")),
    }
    events_df = validated_df.filter(col("event_pos").isNotNull()).withColumns(
        route_columns
    )
    batches_df = events_df.groupBy("request_seq", "mapping_id", *route_columns).agg(
        count("event_error").alias("unreadable")
    )
    return batches_df.filter("unreadable = 0").drop("unreadable")


def find_invalid_values(validated_df: DataFrame) -> DataFrame:
    """Return all shadow table schema violations in routed batches, not just the first per request."""
    violations_df = validated_df.filter(col("stage") == "store").select(
        *ARRIVAL_ORDER, *TABLE_KEY, inline("violations")
    )
    return violations_df.select(*ARRIVAL_ORDER, "column_name", *TABLE_KEY, "problem")


def compare_key_values(validated_df: DataFrame) -> DataFrame:
    """Compare key values with row values, returning one row per accepted event and key column.

    Like ``detect_schema_drift``, this requires events validated with ``as_sent=True``.
    """
    column_name = col("column_name")
    is_upsert = col("op") == UPSERT
    comparison_columns = {
        "key_form": when(col("positional_key").isNull(), "named").otherwise(
            "positional"
        ),
        "key_value": restore_numbers(col("key_members")[column_name]),
        "row_value": when(is_upsert, restore_numbers(col("row")[column_name])),
    }
    return (
        validated_df.filter("accepted")
        .withColumn("column_name", explode("key_columns"))
        .withColumns(comparison_columns)
        .withColumn(
            "agrees", when(is_upsert, is_true(col("key_value") == col("row_value")))
        )
        .select(
            *ARRIVAL_ORDER, "column_name", *TABLE_KEY, *comparison_columns, "agrees"
        )
    )


def detect_schema_drift(validated_df: DataFrame) -> DataFrame:
    """Report fields outside the table schema (``unknown``) and missing columns (``absent``) in accepted upserts."""

    def tag_columns(column_names: Column, drift_type: str) -> Column:
        return transform(
            column_names,
            lambda name: named_struct(column_name=name, drift=lit(drift_type)),
        )

    def build_aggregations(
        event_count: Column, first_seq_column: str, last_seq_column: str
    ) -> list[Column]:
        return [
            event_count.alias("event_count"),
            F.min(first_seq_column).alias("first_seq"),
            F.max(last_seq_column).alias("last_seq"),
        ]

    # Producers send few distinct field sets, so aggregate first and compare each set with the schema only once.
    field_sets_df = (
        validated_df.filter(col("accepted") & (col("op") == UPSERT))
        .groupBy(*TABLE_KEY, "table_columns", map_keys("row").alias("members"))
        .agg(*build_aggregations(count("*"), "request_seq", "request_seq"))
    )
    unknown = array_except("members", "table_columns")
    absent = array_except("table_columns", "members")
    drift_df = field_sets_df.select(
        "*",
        inline(concat(tag_columns(unknown, "unknown"), tag_columns(absent, "absent"))),
    )
    return drift_df.groupBy(*TABLE_KEY, "column_name", "drift").agg(
        *build_aggregations(F.sum("event_count"), "first_seq", "last_seq")
    )


def count_request_outcomes(validated_df: DataFrame) -> DataFrame:
    """Count requests by database, kind and outcome, excluding those without a mapping_id."""
    kind = first_match(
        (col("stage").isin("body", "event"), "unknown"),
        (col("event_pos").isNull(), "resolved"),
    )
    outcome = first_match(
        (col("accepted"), "ok"), (col("http_status") == 400, "bad_request")
    )
    return (
        one_per_request(validated_df)
        .filter(col("mapping_id").isNotNull())
        .withColumns(
            {
                "kind": kind.otherwise("row_batch"),
                "outcome": outcome.otherwise("internal_error"),
            }
        )
        .groupBy("db_name", "kind", "outcome")
        .agg(
            count("*").alias("requests"), F.max("received_at").alias("last_request_at")
        )
    )
