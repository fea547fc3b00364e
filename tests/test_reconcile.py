"""Tests for reconciliation passes, constraint checks and control records."""

import pytest
from pyspark.sql.functions import col

from evenkeel.feed.admission import validate_events
from evenkeel.feed.control import ControlRecords
from evenkeel.feed.ingest import ingest
from evenkeel.feed.shadows import (
    materialize_latest_changes,
    read_shadows,
    build_shadows_from_changes,
)
from evenkeel.migration import FINDINGS_TABLE, migrate, prepare_store
from evenkeel.plans.tables import ForeignKey
from evenkeel.reconcile import constraints
from evenkeel.reconcile.passes import get_pass_history, run_pass, run_passes
from evenkeel.reconcile.verdicts import evaluate_mappings, get_passing_mappings
from evenkeel.sources.landing import write_to_landing
from tests.support import (
    CHILDREN,
    PARENTS,
    to_multiset,
    batch,
    copied,
    definition,
    delete,
    make_parent_child_catalog,
    make_parent_child_plan,
    make_df,
    key,
    make_plan,
    make_requests,
    upsert,
    watermark,
)

PARENT_SCHEMA = "db_name string, id bigint, name string, size bigint"
INITIAL_ROWS = [
    ("db_a", 1, "same", 0),
    ("db_a", 2, "old", 3),
    ("db_a", 3, "by hand", 7),
    ("db_b", 1, "b", 1),
]


@pytest.fixture(scope="module")
def plan(spark):
    return make_parent_child_plan(
        spark, a={"stream_state": {"reconciled_watermark": "5"}}
    )


@pytest.fixture(scope="module")
def destination_paths(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("destination") / "parents")
    make_df(spark, PARENT_SCHEMA, INITIAL_ROWS).write.parquet(path)
    return {PARENTS: path}


@pytest.fixture
def feed(spark, plan, store, destination_paths):
    """Prepare the store and return a function that ingests requests into it."""
    prepare_store(store, plan, destination_paths)

    def ingest_requests(*requests):
        commit = store.begin("ingest")
        ingest(
            commit,
            plan,
            make_requests(spark, *requests, first_seq=10 * commit.base.version),
        )

    return ingest_requests


def parent(row_id, name):
    return upsert(PARENTS, id=row_id, name=name, size=99)


def test_run_passes_retries_failed_pass_and_resumes_after_restart(plan, store, feed):
    requests_by_pass = {
        1: (batch("b", parent(1, "twin"), parent(2, "twin")), watermark("b", "1")),
        2: (batch("b", parent(2, "other")), watermark("b", "2")),
    }

    def before_pass(pass_no):
        feed(*requests_by_pass.pop(pass_no))

    run_passes(store, plan, 1, before_pass)
    run_passes(store, plan, 2, before_pass)
    assert to_multiset(
        get_pass_history(store, plan, PARENTS).filter("mapping_id = 'b'")
    ) == to_multiset([("b", 1, "unique", 1, None), ("b", 2, "ok", 2, "2.0000000000")])
    records = ControlRecords.from_snapshot(store.snapshot())
    assert records.tables.filter("mapping_id = 'b' AND last_error <> ''").isEmpty()


def test_incremental_pass_writes_only_net_changes(plan, store, feed):
    feed(batch("a", parent(1, "one"), parent(2, "two"), parent(3, "three")))
    run_pass(store, plan)
    reverted_changes = (
        parent(1, "changed"),
        parent(1, "one"),
        parent(9, "brief"),
        delete(PARENTS, 9),
    )
    feed(
        batch(
            "a",
            *reverted_changes,
            parent(2, "zwei"),
            delete(PARENTS, 3),
            parent(4, "four")
        )
    )
    assert to_multiset(
        run_pass(store, plan, incremental=True).actions(),
        "key_text",
        "action",
        "changed_columns",
    ) == to_multiset(
        [("2", "update", ["name"]), ("3", "delete", []), ("4", "insert", [])]
    )
    assert run_pass(store, plan).actions().isEmpty()


def test_first_incremental_pass_runs_full_comparison(plan, store, feed):
    feed(batch("a", parent(1, "same")), batch("b", parent(1, "b")))
    result = run_pass(store, plan, incremental=True)
    assert to_multiset(result.actions(), "key_text", "action") == to_multiset(
        [("2", "delete"), ("3", "delete")]
    )


def test_mappings_can_share_database_but_not_table(spark):
    tables_by_mapping = {"a": [PARENTS], "b": [CHILDREN], "c": [CHILDREN]}
    shared_db_config = {"db_name": "db_a"}
    verdicts = evaluate_mappings(
        {},
        make_plan(
            spark,
            tables_by_mapping,
            make_parent_child_catalog("db_a"),
            b=shared_db_config,
            c=shared_db_config,
        ),
    )
    assert get_passing_mappings(verdicts) == ["a"]


def test_unsupported_expression_fails_only_its_own_mapping(spark):
    unsupported_catalog = [
        row | {"generated_as": row.get("generated_as") and "name ->> 'x'"}
        for row in make_parent_child_catalog("db_b")
    ]
    plan = make_plan(
        spark,
        {"a": [PARENTS], "b": [PARENTS]},
        make_parent_child_catalog("db_a") + unsupported_catalog,
    )
    shadows = build_shadows_from_changes(
        materialize_latest_changes(
            validate_events(make_requests(spark, batch("a", parent(1, "x"))), plan)
        ),
        plan,
    )
    assert get_passing_mappings(evaluate_mappings(shadows, plan)) == ["a"]


def test_incremental_pass_finds_same_violations_as_full_check(plan, store, feed):
    parent_child_events = [parent(1, "one"), parent(2, "two")], [
        upsert(CHILDREN, id=1, parent_id=2)
    ]
    feed(
        *(
            batch(mapping_id, *events)
            for mapping_id in "ab"
            for events in parent_child_events
        )
    )
    assert get_passing_mappings(run_pass(store, plan).verdicts) == ["a", "b"]
    feed(batch("a", parent(3, "one")), batch("b", delete(PARENTS, 2)))
    verdicts = run_pass(store, plan, incremental=True).verdicts
    assert [verdicts[mapping_id].status for mapping_id in "ab"] == [
        "unique",
        "foreign_key",
    ]
    assert verdicts == evaluate_mappings(
        read_shadows(store.snapshot(), plan.tables), plan
    )


def test_migration_verifies_stored_rows(spark, store, tmp_path):
    catalog = definition(
        "db_a", "destination", PARENTS, id=key(), name="text", size="int8"
    )
    write_to_landing(
        make_requests(spark, batch("a", parent(1, "one"))), str(tmp_path / "landing")
    )
    table = copied(
        spark,
        PARENTS,
        PARENT_SCHEMA,
        [("db_a", 1, "one", 3)],
        [],
        generated={"size": "char_length(name)"},
    )
    counters = migrate(
        store,
        make_plan(spark, {"a": [PARENTS]}, catalog),
        str(tmp_path / "landing"),
        [table],
        {},
    )
    assert to_multiset(counters, "num_success", "num_mismatch") == to_multiset([(0, 1)])


def test_migration_is_idempotent(spark, plan, store, destination_paths, tmp_path):
    landing_path = str(tmp_path / "landing")
    write_to_landing(make_requests(spark, batch("a", parent(1, "one"))), landing_path)
    table = copied(
        spark,
        PARENTS,
        PARENT_SCHEMA,
        [("db_a", 1, "one", 3), ("db_a", 2, "never sent", 10)],
        [],
    )
    for _ in range(2):
        assert to_multiset(
            migrate(store, plan, landing_path, [table], destination_paths)
        ) == to_multiset(
            [
                ("a", PARENTS, True, 2, 1, 0, 1, 0),
                ("b", PARENTS, True, 0, 0, 0, 0, 0),
                ("n", PARENTS, False, 0, 0, 0, 0, 0),
            ]
        )
    assert to_multiset(
        store.snapshot().read(FINDINGS_TABLE), "kind", "key_text"
    ) == to_multiset([("missing_row", "2")])


def test_all_violations_are_reported_for_skewed_values(spark, plan, either_join):
    ids = range(200)
    requests = make_requests(
        spark,
        batch("a", *(parent(row_id, "twin") for row_id in ids), parent(500, "Twin")),
        batch("b", parent(404, "twin")),
        batch(
            "a",
            *(upsert(CHILDREN, id=row_id, parent_id=404) for row_id in ids),
            upsert(CHILDREN, id=500)
        ),
    )
    shadows = build_shadows_from_changes(
        materialize_latest_changes(validate_events(requests, plan)), plan
    )
    assert to_multiset(
        constraints.find_unique_violations(shadows, plan)
    ) == to_multiset([("a", PARENTS, "name", "twin", 200, sorted(map(str, ids)))])
    assert to_multiset(
        constraints.find_orphans(shadows, plan), "key_text", "value_text"
    ) == to_multiset((str(row_id), "404") for row_id in ids)


def test_delete_effects_apply_each_foreign_key_action(spark, either_join):
    rows = [
        ("x", 1, None, None, True),
        ("x", 2, 1, 1, None),
        ("x", 3, 1, 2, True),
        ("y", 2, 1, 1, False),
    ]
    people = make_df(
        spark,
        "db_name string, id bigint, boss bigint, mentor bigint, leaves boolean",
        rows,
    )
    foreign_keys = [
        ForeignKey("people", "boss", "people", "restrict"),
        ForeignKey("people", "mentor", "people", "set_null"),
    ]
    effects = constraints.compute_delete_effects(
        {"people": people}, {"people": ["id"]}, foreign_keys, {"people": col("leaves")}
    )
    assert to_multiset(effects) == to_multiset(
        [("x", "people", "2", "block", 1), ("x", "people", "2", "set_null", 1)]
    )
