"""Apply planned actions to live SQL databases with their constraints enabled.

Executors cannot share a transaction, so they load the changed rows into staging tables in parallel.
One transaction per mapping then merges them into the destination tables with set-based statements:
upserts in parent-first order, followed by deletes in child-first order.
"""

import logging
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, java_method, lit, when

from evenkeel.feed.shadows import Shadows
from evenkeel.functions.text import redact_uris
from evenkeel.functions.values import sql_name
from evenkeel.operators.diff import DELETE
from evenkeel.operators.frames import create_small_df, union_all
from evenkeel.plans.feeds import FeedPlan
from evenkeel.plans.tables import FeedTable
from evenkeel.reconcile.actions import REFRESH, Actions, list_actions, planned_actions
from evenkeel.reconcile.verdicts import (
    OK,
    Verdict,
    Verdicts,
    get_passing_mappings,
    with_errors,
)
from evenkeel.session import (
    JOB_FAILURES,
    get_error_message,
    materialize,
    run_concurrently,
    new_scratch_path,
    write_table,
)
from evenkeel.sources.database import Database, qualify_table_name
from evenkeel.verify.shards import read_sharded

UPSERT = "upsert"

PLANNED = "planned"
APPLIED = "applied"
ROLLED_BACK = "rolled_back"

READS_PER_TABLE = 8

_TAG = "evenkeel_tag"
_REPORT_SCHEMA = "mapping_id string, step_no int, table_label string, phase string, status string, error string"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TransactionStep:
    """One statement of a mapping's transaction: the upserts or the deletes for one table."""

    mapping_id: str
    table: FeedTable
    phase: str

    @property
    def columns(self) -> list[str]:
        """The columns to stage, excluding generated columns, which the database computes."""
        generated = dict(self.table.constraints[self.mapping_id].generated)
        column_names = (
            self.table.key if self.phase == DELETE else self.table.column_names
        )
        return [name for name in column_names if name not in generated]

    def rows(self, actions: DataFrame) -> DataFrame:
        action = col("action")
        in_phase = (
            action == DELETE if self.phase == DELETE else ~action.isin(DELETE, REFRESH)
        )
        values = (col("row")[name].alias(name) for name in self.columns)
        return actions.filter((col("mapping_id") == self.mapping_id) & in_phase).select(
            *values
        )

    def one_per_key(self, raw_table: str, deduped_table: str) -> str:
        """Build the INSERT that deduplicates staged rows by key, keeping the row with the lowest tag."""
        key_list, column_list = (
            ", ".join(map(sql_name, columns))
            for columns in (self.table.key, self.columns)
        )
        min_tags_query = (
            f"SELECT MIN({sql_name(_TAG)}) FROM {raw_table} GROUP BY {key_list}"
        )
        return f"INSERT INTO {deduped_table} SELECT {column_list} FROM {raw_table} WHERE {sql_name(_TAG)} IN ({min_tags_query})"

    def statement(self, staging_table: str) -> str:
        """Build a standard SQL MERGE from the staging table into the destination table."""
        key_columns = [sql_name(name) for name in self.table.key]
        column_names = [sql_name(name) for name in self.columns]
        merge_condition = " AND ".join(f"t.{name} = s.{name}" for name in key_columns)
        merge = f"MERGE INTO {qualify_table_name(self.table.label)} t USING {staging_table} s ON {merge_condition}"
        if self.phase == DELETE:
            return f"{merge} WHEN MATCHED THEN DELETE"
        if assignments := ", ".join(
            f"{name} = s.{name}" for name in column_names if name not in key_columns
        ):
            merge += f" WHEN MATCHED THEN UPDATE SET {assignments}"
        values = ", ".join(f"s.{name}" for name in column_names)
        return f"{merge} WHEN NOT MATCHED THEN INSERT ({', '.join(column_names)}) VALUES ({values})"


def reconcile_databases(
    shadows: Shadows, verdicts: Verdicts, plan: FeedPlan, server: Database
) -> DataFrame:
    """Plan actions against the databases' current rows and apply them with ``write_to_databases``."""
    errors = {}

    def read_live_table(table: FeedTable, mapping_id: str) -> DataFrame | None:
        db_names = [plan.mappings[mapping_id].db_name]
        other_columns = set(table.column_names) - {table.key[0]}
        try:
            df, _ = read_sharded(
                plan.spark,
                server,
                db_names,
                table.label,
                table.key[0],
                [*other_columns],
                READS_PER_TABLE,
            )
            return materialize(df, "live")
        except JOB_FAILURES as exc:
            errors[mapping_id] = get_error_message(exc)
            return None

    passing_mappings = set(get_passing_mappings(verdicts))
    tables_to_read = [
        (table, mapping_id)
        for table in plan.tables
        for mapping_id in table.constraints.keys() & passing_mappings
    ]
    dfs_by_label = defaultdict(list)
    for (table, _), df in zip(
        tables_to_read,
        run_concurrently(
            plan.spark, [partial(read_live_table, *entry) for entry in tables_to_read]
        ),
    ):
        if df is not None:
            dfs_by_label[table.label].append(df)
    verdicts = with_errors(verdicts, errors)
    destination = {label: union_all(dfs) for label, dfs in dfs_by_label.items()}
    return write_to_databases(
        planned_actions(shadows, destination, plan, get_passing_mappings(verdicts)),
        verdicts,
        plan,
        server,
    )


def write_to_databases(
    actions: Actions, verdicts: Verdicts, plan: FeedPlan, server: Database | None
) -> DataFrame:
    """Run one transaction per mapping with an ``ok`` verdict, or do a dry run if ``server`` is None.

    Returns one row per mapping and step, with its ``row_count``. The mapping's ``status`` is ``applied``,
    ``planned``, ``rolled_back``, or the reason its pass was rejected. A failed mapping does
    not stop the others.
    """
    write_tasks = [partial(_materialize_by_mapping, df) for df in actions.values()]
    materialized_actions = dict(zip(actions, run_concurrently(plan.spark, write_tasks)))

    def process_mapping(mapping_id: str, verdict: Verdict) -> list[dict[str, object]]:
        status, error = verdict.status, verdict.error
        if status == OK:
            status, error = (
                _apply_mapping(server, plan, mapping_id, verdict, materialized_actions)
                if server
                else (PLANNED, None)
            )
        outcome = {"mapping_id": mapping_id, "status": status, "error": error}
        numbered_phases = enumerate(_get_ordered_phases(verdict), start=1)
        return [
            outcome | {"step_no": step_no, "table_label": label, "phase": phase}
            for step_no, (label, phase) in numbered_phases
        ]

    results = run_concurrently(
        plan.spark, [partial(process_mapping, *entry) for entry in verdicts.items()]
    )
    steps = create_small_df(
        plan.spark, (step for result in results for step in result), _REPORT_SCHEMA
    )
    phase = when(col("action") == DELETE, DELETE).otherwise(UPSERT).alias("phase")
    counts = (
        list_actions(materialized_actions, plan)
        .groupBy("mapping_id", "table_label", phase)
        .agg(count("*").alias("row_count"))
    )
    report = steps.join(counts, ["mapping_id", "table_label", "phase"], "left").fillna(
        0, "row_count"
    )
    return report.select(*steps.columns, "row_count").withColumn(
        "error", redact_uris(col("error"))
    )


def _materialize_by_mapping(actions: DataFrame) -> DataFrame:
    """Materialize the actions partitioned by mapping, so each transaction reads only its own partition."""
    return write_table(
        actions, new_scratch_path(actions.sparkSession, "actions"), "mapping_id"
    )


def _get_ordered_phases(verdict: Verdict) -> list[tuple[str, str]]:
    return [(label, UPSERT) for label in verdict.order] + [
        (label, DELETE) for label in reversed(verdict.order)
    ]


def _apply_mapping(
    server: Database,
    plan: FeedPlan,
    mapping_id: str,
    verdict: Verdict,
    actions: Actions,
) -> tuple[str, str | None]:
    """Run one mapping's transaction, and return its status and error."""
    tables = {
        table.label: table for table in actions if mapping_id in table.constraints
    }
    steps = [
        TransactionStep(mapping_id, tables[label], phase)
        for label, phase in _get_ordered_phases(verdict)
        if label in tables
    ]
    try:
        _run_transaction(
            plan, server.named(plan.mappings[mapping_id].db_name), steps, actions
        )
    except JOB_FAILURES as exc:
        log.warning("the transaction of %s was rolled back", mapping_id)
        return ROLLED_BACK, get_error_message(exc)
    return APPLIED, None


def _run_transaction(
    plan: FeedPlan, database: Database, steps: list[TransactionStep], actions: Actions
) -> None:
    with ExitStack() as staging_tables:
        statements = []
        for step in steps:
            raw_table, deduped_table = (
                staging_tables.enter_context(_staging_table(plan, database, step))
                for _ in range(2)
            )
            # A task retried after executor loss may load its rows twice. Each attempt tags its rows with
            # new UUIDs, so they can be deduplicated by key even when their values are not comparable.
            with database.transaction(plan.spark) as execute:
                execute(
                    f"ALTER TABLE {raw_table} ADD COLUMN {sql_name(_TAG)} VARCHAR(36)"
                )
            tag = java_method(lit("java.util.UUID"), lit("randomUUID"))
            database.append(
                step.rows(actions[step.table]).withColumn(_TAG, tag), raw_table
            )
            statements += [
                step.one_per_key(raw_table, deduped_table),
                step.statement(deduped_table),
            ]
        with database.transaction(plan.spark) as execute:
            for statement in statements:
                execute(statement)


@contextmanager
def _staging_table(
    plan: FeedPlan, database: Database, step: TransactionStep
) -> Iterator[str]:
    """Create an unconstrained staging table with the step's columns, yield its name, and drop it on exit."""
    table_name = sql_name(
        step.table.label.partition(".")[0], f"evenkeel_{uuid.uuid4().hex}"
    )
    schema_query = f"SELECT {', '.join(map(sql_name, step.columns))} FROM {qualify_table_name(step.table.label)}"
    with database.transaction(plan.spark) as execute:
        execute(f"CREATE TABLE {table_name} AS {schema_query} WITH NO DATA")
    try:
        yield table_name
    finally:
        # A cleanup failure must not cause a committed transaction to be reported as rolled back.
        try:
            with database.transaction(plan.spark) as execute:
                execute(f"DROP TABLE {table_name}")
        except JOB_FAILURES:
            log.warning("the staging table %s was left behind", table_name)
