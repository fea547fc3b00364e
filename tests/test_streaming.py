"""Tests for streaming jobs with restarts, late-arriving files and replayed micro-batches."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest

from evenkeel.feed.ingest import QUARANTINE_TABLE
from evenkeel.feed.shadows import read_shadow
from evenkeel.sources.landing import write_to_landing, stream_requests
from evenkeel.streaming.convergence import ConvergenceStream
from evenkeel.streaming.lag import LagStream
from evenkeel.streaming.latest_rows import LatestRowStream
from evenkeel.streaming.shadows import ShadowStream
from tests.support import (
    PARENTS,
    to_multiset,
    batch,
    copied,
    definition,
    delete,
    make_parent_child_plan,
    key,
    make_plan,
    make_requests,
    upsert,
    watermark,
)


@pytest.fixture(scope="module")
def plan(spark):
    return make_parent_child_plan(spark)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes any given requests to the landing directory and runs a job until it catches up."""
    landing_path = str(tmp_path / "landing")

    def run_job(job, *requests, first_seq=1):
        if requests:
            write_to_landing(
                make_requests(spark, *requests, first_seq=first_seq), landing_path
            )
        job.start(stream_requests(spark, landing_path)).awaitTermination()

    return run_job


def parent(row_id, name):
    return upsert(PARENTS, id=row_id, name=name)


def test_late_files_do_not_overwrite_newer_changes(plan, store, deliver):
    deliver(
        ShadowStream(store, plan),
        batch("a", parent(1, "new"), delete(PARENTS, 2)),
        ("a", "{"),
        first_seq=5,
    )
    deliver(
        ShadowStream(store, plan),
        batch("a", parent(1, "old"), parent(2, "deleted"), parent(3, "late")),
    )
    assert to_multiset(
        read_shadow(store.snapshot(), plan, PARENTS), "id", "name"
    ) == to_multiset([(1, "new"), (3, "late")])
    assert to_multiset(
        store.snapshot().read(QUARANTINE_TABLE), "request_seq"
    ) == to_multiset([(6,)])


def test_new_requests_are_processed_after_checkpoint_loss(plan, store, deliver):
    job = ShadowStream(store, plan)
    deliver(job, batch("a", parent(1, "first")))
    shutil.rmtree(Path(store.path, "progress"))
    deliver(job, batch("a", parent(2, "second")), first_seq=2)
    assert to_multiset(
        read_shadow(store.snapshot(), plan, PARENTS), "name"
    ) == to_multiset([("first",), ("second",)])


def test_replayed_micro_batch_is_counted_once(plan, store, deliver):
    job = LagStream(store, plan)
    deliver(
        job,
        batch("a", parent(1, "x"), delete(PARENTS, 1)),
        ("a", "{"),
        ("unknown", "{}"),
        first_seq=3,
    )
    # Simulate a crash after the batch is published but before Spark commits it to the checkpoint.
    for commit_file in Path(store.path, "progress", job.name, "commits").iterdir():
        commit_file.unlink()
    deliver(job)
    deliver(job, watermark("a", "1778457899000000000.1"))
    assert to_multiset(job.metrics()) == to_multiset(
        [("a", datetime(2026, 5, 11), 3, 1, 1, 1, 999)]
    )


def test_emits_only_keys_whose_latest_event_changed(plan, store, deliver):
    job = LatestRowStream(store, plan, PARENTS)
    deliver(
        job,
        batch("a", parent(1, "draft"), parent(1, "final"), parent(2, "two")),
        first_seq=5,
    )
    assert to_multiset(job.emitted_since(), "id", "name") == to_multiset(
        [(1, "final"), (2, "two")]
    )

    version = store.snapshot().version
    late = batch("a", parent(1, "stale"))
    newer = batch("a", delete(PARENTS, 2))
    deliver(
        LatestRowStream(store, plan, PARENTS),
        late,
        watermark("b", "1"),
        watermark("b", "2"),
        newer,
        first_seq=3,
    )
    store.compact(max_segments=1)
    assert to_multiset(
        job.emitted_since(version), "id", "name", "is_deleted"
    ) == to_multiset([(2, None, True)])


def test_findings_open_and_close_as_events_are_processed(spark, plan, store, deliver):
    source_rows = [("db_a", 1, "one"), ("db_a", 2, "two"), ("db_a", 3, "three")]
    table = copied(
        spark, PARENTS, "db_name string, id bigint, name string", source_rows, []
    )
    job = ConvergenceStream(store, plan, table)
    assert to_multiset(job.open_findings(), "kind") == to_multiset(
        [("missing_row",)] * 3
    )

    deliver(
        job,
        batch(
            "a",
            parent(1, "one"),
            parent(2, "TWO"),
            parent(4, "extra"),
            delete(PARENTS, 5),
        ),
        first_seq=5,
    )
    deliver(
        ConvergenceStream(store, plan, table),
        batch("a", parent(1, "stale"), parent(2, "two"), parent(5, "gone")),
    )
    assert to_multiset(job.open_findings()) == to_multiset(
        [
            ("db_a", 2, "mismatching_row", 5),
            ("db_a", 3, "missing_row", None),
            ("db_a", 4, "extraneous_row", 5),
        ]
    )


def test_streams_use_primary_key_of_each_destination(spark, store):
    schemas = {
        "a": {"id": key(), "name": "text"},
        "c": {"id": "int8", "name": key("text")},
    }
    schemas["b"] = schemas["a"]
    catalog = [
        row
        for mapping_id in schemas
        for row in definition(
            f"db_{mapping_id}", "destination", PARENTS, **schemas[mapping_id]
        )
    ]
    plan = make_plan(spark, dict.fromkeys(schemas, [PARENTS]), catalog)
    requests = make_requests(
        spark,
        *(
            batch(mapping_id, parent(1, "old"), parent(1, "new"))
            for mapping_id in schemas
        ),
    )
    source_rows = [(f"db_{mapping_id}", 1, "new") for mapping_id in schemas]
    table = copied(
        spark, PARENTS, "db_name string, id bigint, name string", source_rows, []
    )
    latest_row_job = LatestRowStream(store, plan, PARENTS)
    convergence_job = ConvergenceStream(store, plan, table)
    for job in (latest_row_job, convergence_job):
        job.run_batch(requests, 0)
    emitted = to_multiset(latest_row_job.emitted_since(), "mapping_id", "name")
    assert emitted == to_multiset(
        [("a", "new"), ("b", "new"), ("c", "old"), ("c", "new")]
    )
    assert to_multiset(
        convergence_job.open_findings(), "db_name", "name", "kind"
    ) == to_multiset([("db_c", "old", "extraneous_row")])
