"""Tests for verification jobs, gates, rechecks and repair."""

import time
from dataclasses import replace

import duckdb
import pytest
from pyspark.sql.functions import lit

from evenkeel.feed.admission import validate_events
from evenkeel.feed.control import ControlRecords
from evenkeel.plans.copies import DESTINATION, SIDES
from evenkeel.sources.dataset import CATALOG_SCHEMA
from evenkeel.verify import gates, repair
from evenkeel.verify.diagnosis import diagnose
from evenkeel.verify.repair_scripts import build_repair_statements
from tests.support import (
    to_multiset,
    batch,
    copied,
    definition,
    make_df,
    key,
    make_plan,
    make_requests,
    upsert,
)

ROW_SCHEMA = "db_name string, id bigint, name string, size bigint"


def make_catalog_rows(db_name, label="s.t"):
    return [
        row
        for side in SIDES
        for row in definition(db_name, side, label, id=key(), name="text", size="int8")
    ]


def unreadable(side):
    # The connection URL and password are dummy test values.
    raise OSError(f"cannot reach the {side} at pg://user:hunter2@db.example/x")


def test_cutover_requires_drained_feed_clean_tables_and_verified_rows(spark):
    clean_state = {
        "stream_state": {"received_watermark": "9", "reconciled_watermark": "9.0"},
        "table_states": [{"table_label": "s.t", "last_success_watermark": "09"}],
    }
    names = ("ready", "empty", "behind", "unrecorded")
    stored_states = dict.fromkeys(names, clean_state) | {
        "unrecorded": clean_state | {"table_states": None}
    }
    plan = make_plan(
        spark,
        dict.fromkeys(names, ["s.t"]),
        [row for name in names for row in make_catalog_rows(f"db_{name}")],
        **stored_states,
    )
    rows = [(f"db_{name}", 1, "a", 1) for name in names if name != "empty"]
    gate = gates.evaluate_verification_gate(
        plan, [copied(spark, "s.t", ROW_SCHEMA, rows, rows)]
    )
    messages_df = make_df(
        spark, "mapping_id string, watermark decimal(29,10)", [("behind", 10)]
    )
    readiness_df = gates.evaluate_cutover_readiness(
        gate, ControlRecords.from_mappings(plan.mapping_rows), messages_df, plan
    )
    assert to_multiset(
        readiness_df, "mapping_id", "drained", "tables_clean", "verified", "ready"
    ) == to_multiset(
        [
            ("ready", True, True, True, True),
            ("empty", True, True, False, False),
            ("behind", False, True, True, False),
            ("unrecorded", True, False, True, False),
        ]
    )


def test_repair_changes_only_differing_values_and_is_idempotent(spark):
    source = [("x", 1, "1.5", 1), ("x", 2, None, 2), ("x", 3, "3", 3)]
    destination = [("x", 1, "1.50", 9), ("x", 2, "2", 2), ("x", 4, "4", 4)]
    types = {"name": ("numeric", "numeric"), "size": ("int8", "int8")}
    table = copied(spark, "s.t", ROW_SCHEMA, source, destination, types=types)
    plan = repair.plan_repair(table)
    repaired_df = repair.apply_repair(
        table.with_destination(table.read(DESTINATION).withColumn("own", lit(7))), plan
    )
    expected = to_multiset(
        [("x", 1, "1.50", 1, 7), ("x", 2, None, 2, 7), ("x", 3, "3", 3, None)]
    )
    assert (
        to_multiset(repaired_df)
        == to_multiset(repair.apply_repair(table.with_destination(repaired_df), plan))
        == expected
    )


def test_repair_stored_tables_is_idempotent(spark, store, tmp_path):
    source = [("x", 1, "né", 3), ("x", 2, "new", 0)]
    destination = [("x", 1, "old", 3), ("y", 1, "extra", 5)]
    table = copied(
        spark,
        "s.t",
        ROW_SCHEMA,
        source,
        destination,
        generated={"size": "char_length(name)"},
    )
    paths = {"s.t": str(tmp_path / "destination")}
    table.read(DESTINATION).write.parquet(paths["s.t"])
    assert to_multiset(
        repair.repair_stored_tables(store, [table], paths)
    ) == to_multiset([("x", "s.t", 1, 1, 1, 0, 2, 0), ("y", "s.t", 0, 0, 0, 1, 0, 0)])
    assert to_multiset(
        repair.repair_stored_tables(store, [table], paths)
    ) == to_multiset([("x", "s.t", 0, 0, 0, 0, 2, 0)])
    assert to_multiset(
        repair.read_repaired_table(store.snapshot(), table)
    ) == to_multiset([("x", 1, "né", 2), ("x", 2, "new", 3)])
    assert to_multiset(spark.read.parquet(paths["s.t"])) == to_multiset(destination)


def test_json_with_duplicate_keys_matches_regardless_of_session_config(spark):
    strict_session = spark.newSession()
    strict_session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    rows_per_side = [("x", 1, '{"a":1,"a":2}', 0)], [("x", 1, '{"a":2}', 0)]
    table = copied(
        strict_session,
        "s.t",
        ROW_SCHEMA,
        *rows_per_side,
        types={"name": ("json", "jsonb")},
    )
    assert to_multiset(table.pairs(), "kind") == to_multiset([("matching_row",)])


def test_repair_statements_sync_destination_with_source(spark):
    source = [
        ("x", 10, "it's\nNULL", 9),
        ("x", 9, None, 0),
        ("x", 3, "NULL", 4),
        ("x", 5, "same", 4),
    ]
    destination = [("x", 3, None, 0), ("x", 4, "extra", 5), ("x", 5, "same", 77)]
    catalog = definition("x", "source", "s.t", id=key(), name="text", size="int8")
    generated_column = "int8", {"generated_as": "length(name)"}
    catalog += definition(
        "x", "destination", "s.T", id=key(), name="text", size=generated_column
    )
    steps = build_repair_statements(
        make_df(spark, CATALOG_SCHEMA, catalog),
        [copied(spark, "s.t", ROW_SCHEMA, source, destination)],
    )
    steps = sorted(steps.collect(), key=lambda step: step.step_no)
    assert [step[2:6] for step in steps] == [
        ("3", "update", ["name"], 1),
        ("9", "insert", ["id", "name"], 2),
        ("10", "insert", ["id", "name"], 3),
        ("4", "delete", [], 4),
    ]
    assert steps[-1].sql_text == 'DELETE FROM "s"."T" WHERE "id" = 4;'
    connection = duckdb.connect().execute(
        "CREATE SCHEMA s; CREATE TABLE s.T (id BIGINT, name TEXT)"
    )
    connection.executemany(
        "INSERT INTO s.T VALUES (?, ?)", [row[1:3] for row in destination]
    )
    connection.execute("".join(step.sql_text for step in steps))
    assert to_multiset(connection.sql("FROM s.T").fetchall()) == to_multiset(
        [row[1:3] for row in source]
    )


def test_diagnose_identifies_root_cause_of_differences(spark):
    plan = make_plan(
        spark,
        {"a": ["s.t"]},
        make_catalog_rows("db_a"),
        a={"stream_state": {"reconciled_watermark": "5"}},
    )
    source = [("db_a", row_id, "right", 1) for row_id in (1, 2, 3, 4)]
    destination = [
        source[0],
        ("db_a", 3, "edited", 1),
        source[3],
        ("db_a", 9, "added", 1),
    ]
    table = copied(spark, "s.t", ROW_SCHEMA, source, destination)
    events = (
        upsert("s.t", id=row_id, name="right", size=1) | {"updated": ts}
        for row_id, ts in ((1, "6"), (2, "6"), (3, "5"))
    )
    validated_events = validate_events(make_requests(spark, batch("a", *events)), plan)
    diagnosis_df = diagnose(
        validated_events, ControlRecords.from_mappings(plan.mapping_rows), plan, [table]
    )
    assert to_multiset(diagnosis_df.drop("mapping_id", "table_label")) == to_multiset(
        [
            ("2", "missing_row", "match", "lag", 1),
            ("3", "mismatching_row", "match", "destination", 1),
            ("4", "match", "missing_row", "feed", None),
            ("9", "extraneous_row", "match", "destination", None),
        ]
    )
