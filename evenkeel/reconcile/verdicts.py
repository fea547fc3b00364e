"""Validate whether each mapping's shadow tables can be published, and record the result."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    format_string,
    greatest,
    struct,
    when,
)

from evenkeel.feed.control import ControlRecords
from evenkeel.feed.shadows import Shadows
from evenkeel.functions.clock import format_clock, parse_clock
from evenkeel.functions.expressions import is_in, is_true
from evenkeel.operators.frames import create_small_df
from evenkeel.plans.feeds import FeedPlan
from evenkeel.plans.table_order import check_mappings
from evenkeel.reconcile.constraints import (
    RecentChanges,
    find_missing_parents,
    find_duplicate_values,
)
from evenkeel.session import run_concurrently

OK = "ok"
# Status of a mapping whose reconcile pass was aborted by a runtime error.
ERROR = "error"

# Validation failure types, in order of precedence.
FAILURE_KINDS = ("definition", "unique", "foreign_key")

_TABLE_KEY = ["mapping_id", "table_label"]


@dataclass(frozen=True)
class Verdict:
    """Result of one mapping's reconcile pass. ``order`` lists its tables parents first, where possible."""

    status: str
    order: tuple[str, ...]
    failing_table: str | None = None
    error: str | None = None


Verdicts = dict[str, Verdict]


def evaluate_mappings(
    shadows: Shadows, plan: FeedPlan, recent_changes: RecentChanges | None = None
) -> Verdicts:
    """Validate table definitions, unique constraints and foreign keys independently for each mapping.

    The failing table is the first one on which a database would have raised an error. Each check
    collects at most one row per listed table.
    """
    definitions, unique_violations, fk_violations = run_concurrently(
        plan.spark,
        [
            partial(_validate_definitions, plan),
            lambda: _collect_first_violation_per_table(
                find_duplicate_values(shadows, plan, recent_changes),
                "column %s holds %s more than once",
            ),
            lambda: _collect_first_violation_per_table(
                find_missing_parents(shadows, plan, recent_changes),
                "column %s references %s, which is absent",
            ),
        ],
    )
    errors_by_kind = {
        kind: {
            (row.mapping_id, row.table_label): row.problem
            for row in rows
            if row.problem
        }
        for kind, rows in zip(
            FAILURE_KINDS, (definitions, unique_violations, fk_violations)
        )
    }
    errors_by_kind["definition"] |= _find_conflicting_tables(
        plan
    ) | _find_uncomputable_tables(shadows)
    verdicts = dict.fromkeys(plan.mappings, Verdict(OK, ()))
    sorted_definitions = sorted(
        definitions,
        key=lambda row: (row.mapping_id, row.upsert_rank or row.list_position),
    )
    for mapping_id, rows in groupby(sorted_definitions, key=lambda row: row.mapping_id):
        table_order = tuple(row.table_label for row in rows)
        failures = [
            (kind, label, error)
            for label in table_order
            for kind in FAILURE_KINDS
            if (error := errors_by_kind[kind].get((mapping_id, label)))
        ]
        verdicts[mapping_id] = Verdict(OK, table_order)
        if failures:
            status = min((kind for kind, _, _ in failures), key=FAILURE_KINDS.index)
            _, label, error = failures[0]
            verdicts[mapping_id] = Verdict(
                status,
                table_order,
                label,
                f"reconcile upsert failed for {label}: {error}",
            )
    return verdicts


def unchecked_verdicts(plan: FeedPlan) -> Verdicts:
    """Return a passing verdict for every mapping, for destinations that do not enforce constraints."""
    return {
        mapping_id: Verdict(OK, tuple(mapping.table_labels))
        for mapping_id, mapping in plan.mappings.items()
    }


def with_errors(verdicts: Verdicts, errors: Mapping[str, str]) -> Verdicts:
    """Return the verdicts with runtime errors applied. Each error is attributed to its mapping's first table."""

    def to_error_verdict(verdict: Verdict, error: str) -> Verdict:
        label = next(iter(verdict.order), None)
        return Verdict(
            ERROR, verdict.order, label, f"reconcile upsert failed for {label}: {error}"
        )

    return verdicts | {
        mapping_id: to_error_verdict(verdicts[mapping_id], error)
        for mapping_id, error in errors.items()
    }


def get_passing_mappings(verdicts: Verdicts) -> list[str]:
    """Return the IDs of the mappings with status ``OK``."""
    return [
        mapping_id for mapping_id, verdict in verdicts.items() if verdict.status == OK
    ]


def verdicts_to_df(verdicts: Verdicts, plan: FeedPlan) -> DataFrame:
    """Return one row per mapping and listed table, with the mapping's ``status`` and the table's ``new_error``."""
    rows = (
        {
            "mapping_id": mapping_id,
            "table_label": label,
            "status": verdict.status,
            "new_error": verdict.error if label == verdict.failing_table else None,
        }
        for mapping_id, verdict in verdicts.items()
        for label in verdict.order
    )
    return create_small_df(
        plan.spark,
        rows,
        "mapping_id string, table_label string, status string, new_error string",
    )


def update_control_after_pass(
    control: ControlRecords, verdicts: Verdicts, plan: FeedPlan
) -> ControlRecords:
    """Return the control records updated with the results of a reconcile pass.

    On success, advance the watermarks to the received watermark, record the timestamp and clear
    errors. On failure, record the error on the failing table and leave everything else unchanged.
    """
    received = parse_clock(col("received_watermark"))
    reconciled = greatest(received, parse_clock(col("reconciled_watermark")))
    new_watermark = when(
        is_in("mapping_id", get_passing_mappings(verdicts)), format_clock(reconciled)
    )
    streams_df = control.streams.withColumn(
        "reconciled_watermark", coalesce(new_watermark, col("reconciled_watermark"))
    )

    succeeded = is_true(col("status") == OK)
    updates = {
        "last_success_at": when(succeeded, current_timestamp()).otherwise(
            col("last_success_at")
        ),
        "last_success_watermark": coalesce(
            when(succeeded, format_clock(received)), col("last_success_watermark")
        ),
        "last_error": when(~succeeded, coalesce("new_error", "last_error")),
    }
    tables_df = (
        control.tables.join(verdicts_to_df(verdicts, plan), _TABLE_KEY, "left")
        .join(
            control.streams.select("mapping_id", "received_watermark"),
            "mapping_id",
            "left",
        )
        .withColumns(updates)
        .select(*control.tables.columns)
    )
    return ControlRecords(streams_df, tables_df)


@lru_cache(maxsize=1)
def _validate_definitions(plan: FeedPlan) -> list[Row]:
    """Validate the plan's table definitions. Cached because they do not change between passes."""
    return check_mappings(plan).collect()


def _find_conflicting_tables(plan: FeedPlan) -> dict[tuple[str, str], str]:
    """Find tables written by multiple mappings, which would delete each other's rows."""
    mapping_tables = [
        (mapping, label)
        for mapping in plan.mappings.values()
        for label in mapping.table_labels
    ]
    writer_counts = Counter(
        (mapping.db_name, label) for mapping, label in mapping_tables
    )
    conflicts = (
        (mapping.mapping_id, label)
        for mapping, label in mapping_tables
        if writer_counts[mapping.db_name, label] > 1
    )
    return dict.fromkeys(conflicts, "another mapping writes the same table")


def _find_uncomputable_tables(shadows: Shadows) -> dict[tuple[str, str], str]:
    """Find tables with a generated column that Spark cannot compute. Only mappings that use the column should fail."""
    errors = {}
    for table, shadow_df in shadows.items():
        for (name, sql), mapping_ids in table.mappings_by(
            lambda rules: rules.generated
        ).items():
            try:
                shadow_df.selectExpr(sql)
            except AnalysisException:
                errors |= {
                    (mapping_id, table.label): f"cannot compute column {name} as {sql}"
                    for mapping_id in mapping_ids
                }
    return errors


def _collect_first_violation_per_table(
    violations: DataFrame, message_template: str
) -> list[Row]:
    first_violation = F.min(struct("column_name", "value_text"))
    message = format_string(
        message_template, first_violation["column_name"], first_violation["value_text"]
    )
    return violations.groupBy(*_TABLE_KEY).agg(message.alias("problem")).collect()
