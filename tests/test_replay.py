"""Tests for replay scripts and event ordering checks."""

import gzip
import random
from datetime import datetime, timezone

import duckdb
import pytest

from evenkeel.plans.tables import ForeignKey
from evenkeel.replay import order_checks, scripts
from evenkeel.replay.events import build_replay_events
from tests.support import (
    CHILDREN,
    PARENTS,
    to_multiset,
    batch,
    delete,
    make_parent_child_plan,
    make_requests,
    upsert,
)

TABLES = [PARENTS, CHILDREN]
FOREIGN_KEYS = [ForeignKey(CHILDREN, "parent_id", PARENTS)]


@pytest.fixture(scope="module")
def plan(spark):
    return make_parent_child_plan(spark)


def test_each_script_reproduces_final_database_state(
    spark, plan, tmp_path, monkeypatch
):
    monkeypatch.setattr(scripts, "STATEMENTS_PER_FILE", 2)
    name = "O'Neil'); --\n\\ é"
    requests = make_requests(
        spark,
        batch(
            "a",
            upsert(
                CHILDREN, id=1, parent_id=10, born_at="2026-05-11T03:00:00.000001+02:00"
            ),
            upsert(PARENTS, id=10, name="x"),
        ),
        batch(
            "a",
            upsert(PARENTS, id=10, name=name, size=99),
            upsert(PARENTS, id=9, name="NULL"),
            upsert(PARENTS, id=3, name="y"),
        ),
        batch("a", delete(PARENTS, 3), delete(PARENTS, None)),
        batch("b", upsert(PARENTS, id=1, name="elsewhere")),
    )
    events = build_replay_events(requests, plan, TABLES)
    load_steps = scripts.build_load_steps(events, plan, TABLES)
    assert to_multiset(
        load_steps.filter("mapping_id = 'a'"), "step_no", "key_text"
    ) == to_multiset([(1, "9"), (2, "10"), (3, "1")])
    order_columns = {"arrival": "arrival_step", "batch": "batch_step"}
    scripts.write_scripts(
        scripts.build_replay_steps(events, plan, TABLES),
        order_columns,
        str(tmp_path / "replay"),
    )
    scripts.write_scripts(load_steps, {"collapsed": "step_no"}, str(tmp_path / "load"))

    script_dirs = list(tmp_path.glob("*/order=*/mapping_id=a"))
    assert len(script_dirs) == 3
    for script_dir in script_dirs:
        script = "".join(
            path.read_text() for path in sorted(script_dir.glob("*/*.txt"))
        )
        assert script.startswith("BEGIN;\n") and script.endswith("\nCOMMIT;\n")
        connection = duckdb.connect()
        connection.execute(
            """CREATE SCHEMA public;
            CREATE TABLE public.parents (id BIGINT PRIMARY KEY, name TEXT, size BIGINT DEFAULT -1);
            CREATE TABLE public.children (id BIGINT PRIMARY KEY, parent_id BIGINT, born_at TIMESTAMPTZ);"""
        )
        connection.execute(script)
        assert to_multiset(
            connection.sql("FROM public.parents").fetchall()
        ) == to_multiset([(9, "NULL", -1), (10, name, -1)])
        born_at = datetime(2026, 5, 11, 1, 0, 0, 1, timezone.utc)
        assert to_multiset(
            connection.sql("FROM public.children").fetchall()
        ) == to_multiset([(1, 10, born_at)])


def test_replay_output_is_compressed_and_contains_all_steps(
    spark, plan, tmp_path, monkeypatch
):
    monkeypatch.setattr(scripts, "STATEMENTS_PER_FILE", 250)
    child_parent_pairs = [
        (upsert(CHILDREN, id=n, parent_id=n), upsert(PARENTS, id=n, name=f"it's {n}"))
        for n in range(200)
    ]
    requests = make_requests(
        spark,
        *(
            batch("a", delete(PARENTS, n), *pair)
            for n, pair in enumerate(child_parent_pairs)
        ),
    )
    steps = scripts.write_replay(
        build_replay_events(requests, plan, TABLES), plan, TABLES, str(tmp_path / "out")
    ).collect()
    assert to_multiset(
        (step.arrival_step, step.batch_step) for step in steps
    ) == to_multiset(
        (3 * n + pos, 3 * n + 4 - pos) for n in range(200) for pos in (1, 2, 3)
    )
    for order in ("arrival", "batch"):
        compressed = b"".join(
            path.read_bytes()
            for path in sorted(tmp_path.glob(f"out/order={order}/*/*/*.txt.gz"))
        )
        lines = [
            step.sql_text
            for step in sorted(steps, key=lambda step: step[f"{order}_step"])
        ]
        assert gzip.decompress(compressed).decode().splitlines() == [
            "BEGIN;",
            *lines,
            "COMMIT;",
        ]
        assert len(compressed) * 5 < sum(map(len, lines))


def test_order_checks_match_sequential_replay(spark, plan):
    rng = random.Random(2)
    kinds = ("parent", "child", "child gone", "parent gone")
    batches = [
        [
            (rng.choice(kinds), rng.choice([1, rng.randrange(150)]))
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(200)
    ]

    def simulate_replay(in_batch_order):
        parent_states, failures = {}, {}
        for seq, events in enumerate(batches, start=1):
            ordered_events = sorted(
                enumerate(events),
                key=lambda item: in_batch_order * kinds.index(item[1][0]),
            )
            for pos, (kind, parent_id) in ordered_events:
                if kind.startswith("parent"):
                    parent_states[parent_id] = kind
                elif kind == "child" and parent_states.get(parent_id) != "parent":
                    has_parent_upsert = any(
                        ("parent", parent_id) in batch_events
                        for batch_events in batches
                    )
                    failures[seq, pos] = (
                        "deleted"
                        if parent_id in parent_states
                        else "not_yet" if has_parent_upsert else "never"
                    )
        return failures

    def make_event(kind, parent_id):
        upserts = upsert(PARENTS, id=parent_id, name=""), upsert(
            CHILDREN, id=1, parent_id=parent_id
        )
        return (*upserts, delete(CHILDREN, parent_id), delete(PARENTS, parent_id))[
            kinds.index(kind)
        ]

    requests = make_requests(
        spark,
        *(batch("a", *(make_event(*spec) for spec in events)) for events in batches),
    )
    events = build_replay_events(requests, plan, TABLES)
    arrival_failures = simulate_replay(False)
    batch_failures = simulate_replay(True)
    violations = order_checks.find_arrival_violations(events, plan, FOREIGN_KEYS)
    assert to_multiset(violations, "request_seq", "event_pos", "reason") == to_multiset(
        (*position, reason) for position, reason in arrival_failures.items()
    )
    child_upsert_count = sum(
        kind == "child" for batch_events in batches for kind, _ in batch_events
    )
    assert to_multiset(
        order_checks.compare_orderings(events, plan, FOREIGN_KEYS)
    ) == to_multiset(
        [
            (
                "a",
                CHILDREN,
                child_upsert_count,
                len(arrival_failures),
                len(batch_failures),
                len(arrival_failures.keys() - batch_failures),
                min(batch_failures)[0],
            )
        ]
    )
