"""Extract change events from accepted requests, across all tables or as typed rows for one table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, max_by, struct

from evenkeel.feed.admission import validate_events
from evenkeel.feed.messages import DELETE, UPSERT
from evenkeel.functions.clock import format_clock
from evenkeel.functions.expressions import any_of, quoted
from evenkeel.functions.values import serialize_key
from evenkeel.functions.variants import may_contain_word
from evenkeel.operators.frames import union_all
from evenkeel.operators.keyed import DELETED, latest_per_key
from evenkeel.plans.feeds import FeedPlan
from evenkeel.plans.tables import FeedTable
from evenkeel.session import materialize

ARRIVAL_ORDER = ("request_seq", "event_pos")
TABLE_KEY = ("mapping_id", "table_label")
ROW_KEY = (*TABLE_KEY, "table_no", "key")
CHANGE_COLUMNS = (
    *ROW_KEY,
    *ARRIVAL_ORDER,
    "db_name",
    "received_at",
    "op",
    "commit_time",
    "cells",
)

# Aliases for the arrival order columns that avoid collisions with a table's own columns.
REQUEST_SEQ_COLUMN = "_request_seq"
EVENT_POS_COLUMN = "_event_pos"


def get_accepted_changes(validated: DataFrame) -> DataFrame:
    """Return the events of accepted requests, with the ``CHANGE_COLUMNS`` present in the ``validate_events`` output."""
    available_columns = [name for name in CHANGE_COLUMNS if name in validated.columns]
    return validated.filter(col("accepted") & col("event_pos").isNotNull()).select(
        *available_columns
    )


def get_keyed_row_changes(validated: DataFrame) -> DataFrame:
    """Return the accepted changes that identify a row by primary key."""
    return get_accepted_changes(validated).filter(col("key").isNotNull())


def prefilter_requests(
    requests: DataFrame, *labels: str, watermarks: bool = False
) -> DataFrame:
    """Keep all requests that may contain events for the tables, without parsing. A few false positives may remain."""
    search_terms = [label.rpartition(".")[2] for label in labels] + [
        "resolved"
    ] * watermarks
    return requests.filter(
        any_of(may_contain_word(col("body"), term) for term in search_terms)
    )


def get_table_changes(requests: DataFrame, plan: FeedPlan, label: str) -> DataFrame:
    """Return the accepted changes for one table."""
    return get_accepted_changes(
        validate_events(prefilter_requests(requests, label), plan)
    ).filter(col("table_label") == label)


def to_typed_rows(
    changes: DataFrame, plan: FeedPlan, table: FeedTable, *extra_columns: Column | str
) -> DataFrame:
    """Project one table's changes to ``extra_columns`` followed by the table's own named, typed columns."""
    typed_columns = (
        expr(f"{cell.sql()} AS {quoted(name)}") for name, cell in table.cells.items()
    )
    return changes.filter(plan.is_of(table)).select(*extra_columns, *typed_columns)


def to_typed_rows_by_label(
    changes: DataFrame, plan: FeedPlan, label: str, *extra_columns: Column | str
) -> DataFrame:
    """Apply ``to_typed_rows`` to every destination table definition for ``label`` and union the results."""
    return union_all(
        to_typed_rows(changes, plan, table, *extra_columns)
        for table in plan.require_tables(label)
    )


def prepare_merge_rows(
    changes: DataFrame, plan: FeedPlan, table: FeedTable, *extra_columns: Column | str
) -> DataFrame:
    """Prepare one table's changes for a merge.

    Returns ``mapping_id``, ``REQUEST_SEQ_COLUMN``, ``EVENT_POS_COLUMN`` and ``DELETED``, followed by
    ``extra_columns`` and the table's columns.
    """
    if table.key:
        changes = changes.filter("key IS NOT NULL")
    metadata_columns = map(
        expr,
        (
            f"request_seq AS {REQUEST_SEQ_COLUMN}",
            f"event_pos AS {EVENT_POS_COLUMN}",
            f"op = '{DELETE}' AS {DELETED}",
        ),
    )
    return to_typed_rows(
        changes, plan, table, "mapping_id", *metadata_columns, *extra_columns
    )


def get_latest_changes_by_primary_key(
    requests: DataFrame, plan: FeedPlan, label: str
) -> dict[tuple[str, ...], DataFrame]:
    """Return the latest change per row for each primary key that a destination defines for the table.

    The changes have the ``prepare_merge_rows`` columns, including ``db_name``. Table definitions without a
    primary key have no latest change and are excluded.
    """
    changes, tables_by_key = get_table_changes(
        requests, plan, label
    ), plan.tables_by_key(label)
    if sum(map(len, tables_by_key.values())) > 1:
        changes = materialize(changes, "changes")
    changes_by_key = {
        key: union_all(
            prepare_merge_rows(changes, plan, table, "db_name")
            for table in tables_by_key[key]
        )
        for key in tables_by_key
    }
    return {
        key: latest_per_key(
            df, [*key, "mapping_id"], (REQUEST_SEQ_COLUMN, EVENT_POS_COLUMN)
        )
        for key, df in changes_by_key.items()
    }


def get_change_history(requests: DataFrame, plan: FeedPlan, label: str) -> DataFrame:
    """Return every accepted event for one table as a typed row. Deletes populate only the key columns."""
    metadata_columns = (
        *ARRIVAL_ORDER,
        "mapping_id",
        "op",
        format_clock(col("commit_time")).alias("commit_time"),
    )
    return to_typed_rows_by_label(
        get_table_changes(requests, plan, label), plan, label, *metadata_columns
    )


def get_latest_changes_with_counts(validated: DataFrame) -> DataFrame:
    """Return the latest event per key by arrival order, including deletes, with the key's upsert and delete counts."""
    changes = get_keyed_row_changes(validated).select(
        *TABLE_KEY, serialize_key(col("key")).alias("key_text"), "op", *ARRIVAL_ORDER
    )
    upsert_count, delete_count = (count_if(col("op") == op) for op in (UPSERT, DELETE))
    return latest_per_key(
        changes,
        [*TABLE_KEY, "key_text"],
        ARRIVAL_ORDER,
        upserts=upsert_count,
        deletes=delete_count,
    )


def get_state_by_commit_time(
    requests: DataFrame, plan: FeedPlan, label: str
) -> DataFrame:
    """Return one table's current rows, resolving changes by source commit time instead of arrival order.

    This prevents redelivered old requests from overwriting newer rows. Events without a commit
    time rank lowest, and ties go to the later arrival. ``differs_from_shadow`` flags rows that
    would be different or deleted under arrival order.
    """
    row_version = struct("op", "cells")
    latest_versions = (
        get_table_changes(requests, plan, label)
        .filter(col("key").isNotNull())
        .groupBy(*ROW_KEY)
        .agg(
            F.max("commit_time").alias("commit_time"),
            max_by(row_version, struct("commit_time", *ARRIVAL_ORDER)).alias(
                "committed"
            ),
            max_by(row_version, struct(*ARRIVAL_ORDER)).alias("arrived"),
        )
    )
    return to_typed_rows_by_label(
        latest_versions.filter(col("committed.op") == UPSERT).withColumn(
            "cells", col("committed.cells")
        ),
        plan,
        label,
        "mapping_id",
        format_clock(col("commit_time")).alias("commit_time"),
        (col("committed") != col("arrived")).alias("differs_from_shadow"),
    )
