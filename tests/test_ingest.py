"""Tests for change feed ingestion: shadow tables, control records and audits."""

from decimal import Decimal

import pytest

from evenkeel.feed import capture, watermarks
from evenkeel.feed.admission import validate_events, get_watermark_messages
from evenkeel.feed.changes import get_state_by_commit_time
from evenkeel.feed.control import ControlRecords, bootstrap
from evenkeel.feed.ingest import QUARANTINE_TABLE, ingest, ingest_files
from evenkeel.feed.redelivery import audit_redelivery, find_lost_changes
from evenkeel.feed.shadows import read_shadow, get_shadow_table_name
from evenkeel.sources.landing import REQUEST_SCHEMA, write_to_landing
from tests.support import (
    NOTES,
    PARENTS,
    to_multiset,
    batch,
    definition,
    delete,
    make_parent_child_plan,
    make_df,
    key,
    make_plan,
    make_requests,
    upsert,
    watermark,
)


@pytest.fixture(scope="module")
def plan(spark):
    stream_state = {
        "source_database": "old_name",
        "received_watermark": " 9.0",
        "stream_status": "live",
    }
    table_states = [
        {"table_label": PARENTS, "last_error": "earlier"},
        {"table_label": "public.gone", "shadow_name": "g"},
    ]
    return make_parent_child_plan(
        spark, a={"stream_state": stream_state, "table_states": table_states}
    )


def parent(row_id, name, commit_time=None):
    return upsert(PARENTS, id=row_id, name=name) | {"updated": commit_time}


def test_ingest_handles_late_and_duplicate_batches(spark, plan, store):
    older = make_requests(
        spark,
        batch("a", parent(1, "old"), parent(2, "deleted later")),
        batch("n", upsert(NOTES, text="same"), upsert(NOTES, text="same")),
        ("a", "not json"),
    )
    newer = make_requests(
        spark,
        batch("a", parent(1, "new"), delete(PARENTS, 2)),
        batch("b", parent(1, "b")),
        first_seq=9,
    )
    for requests in (newer, older, older):
        snapshot = ingest(store.begin("ingest"), plan, requests)
    assert to_multiset(
        read_shadow(snapshot, plan, PARENTS), "mapping_id", "id", "name"
    ) == to_multiset([("a", 1, "new"), ("b", 1, "b")])
    assert to_multiset(read_shadow(snapshot, plan, NOTES), "text") == to_multiset(
        [("same",), ("same",)]
    )
    assert to_multiset(
        snapshot.read(QUARANTINE_TABLE), "request_seq", "body", "error_code"
    ) == to_multiset([(3, "not json", "invalid_json")])


def test_only_new_files_are_loaded(spark, plan, store, tmp_path):
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir()
    with pytest.raises(FileNotFoundError):
        ingest_files(store, plan, str(landing_dir))
    for _ in range(2):
        make_requests(spark, batch("a", parent(1, "first"))).write.mode(
            "append"
        ).parquet(str(landing_dir))
    first_snapshot = ingest_files(store, plan, str(landing_dir), files_per_batch=1)
    assert first_snapshot.version == 2
    assert ingest_files(store, plan, str(landing_dir)).version == first_snapshot.version

    write_to_landing(
        make_requests(spark, batch("a", parent(2, "second")), first_seq=2),
        str(landing_dir),
    )
    written_df = ingest_files(store, plan, str(landing_dir)).written_since(
        first_snapshot, get_shadow_table_name(plan.require_tables(PARENTS)[0])
    )
    assert to_multiset(written_df, "name") == to_multiset([("second",)])


def test_bootstrap_preserves_progress_and_watermarks_are_monotonic(spark, plan, store):
    bootstrap(store, plan)
    messages = (
        watermark("a", "10.0"),
        watermark("a", "9.5"),
        watermark("a", "soon"),
        watermark("b", "never"),
    )
    ingest(
        store.begin("ingest"),
        plan,
        make_requests(spark, batch("a", parent(1, "kept")), *messages),
    )
    snapshot = bootstrap(store, plan)
    records = ControlRecords.from_snapshot(snapshot)
    assert to_multiset(
        records.streams, "source_database", "received_watermark", "stream_status"
    ) == to_multiset(
        [
            ("db_a", "10.0000000000", "live"),
            ("db_b", None, "bootstrap_pending"),
            ("db_n", None, "bootstrap_pending"),
        ]
    )
    assert to_multiset(
        records.tables.filter("mapping_id = 'a'"), "shadow_name", "last_error"
    ) == to_multiset(
        [("a__public__parents", "earlier"), ("a__public__children", None), ("g", None)]
    )
    assert to_multiset(read_shadow(snapshot, plan, PARENTS), "name") == to_multiset(
        [("kept",)]
    )
    stored_fields = snapshot.tables[
        get_shadow_table_name(plan.require_tables(PARENTS)[0])
    ].schema["fields"]
    assert [field["name"] for field in stored_fields if not field["nullable"]] == [
        "id",
        "name",
    ]


def test_bootstrap_rejects_schema_change(spark, plan, store):
    bootstrap(store, plan)
    changed_plan = make_plan(
        spark, {"a": [PARENTS]}, definition("db_a", "destination", PARENTS, id=key())
    )
    with pytest.raises(ValueError, match="differ from its stored shadow"):
        bootstrap(store, changed_plan)


def test_stale_redelivery_is_detected_and_corrected_by_commit_time_ordering(
    spark, plan
):
    stale_batch = batch("b", parent(1, "old", "5.1"))
    requests = make_requests(
        spark,
        stale_batch,
        batch("b", parent(1, "new", "5.2")),
        watermark("b", "5.1"),
        stale_batch,
    )
    validated_df = validate_events(requests, plan)
    audit_df = audit_redelivery(
        validated_df, plan, ControlRecords.from_mappings(plan.mapping_rows)
    )
    assert to_multiset(audit_df.filter("outcome <> 'harmless'")) == to_multiset(
        [
            ("b", PARENTS, 3, 1, 1, 1, 1, "defective"),
            ("a", PARENTS, 0, 0, 0, 0, 0, "operator_action"),
        ]
    )
    assert to_multiset(
        get_state_by_commit_time(requests, plan, PARENTS), "name", "differs_from_shadow"
    ) == to_multiset([("new", True)])
    assert to_multiset(
        watermarks.find_late_events(validated_df), "request_seq", "behind_ms"
    ) == to_multiset([(4, 0)])


def test_lost_changes_exclude_redelivered_and_superseded_events(spark, plan):
    requests = make_requests(
        spark,
        batch("a", parent(1, "first", "1")),
        batch(
            "a",
            parent(1, "lost", "2"),
            parent(2, "resent", "2"),
            parent(3, "overtaken", "2"),
            parent(4, None, "2"),
        ),
        batch("a", parent(2, "resent", "2"), parent(3, "newer", "3")),
    )
    lost_df = find_lost_changes(validate_events(requests, plan))
    assert to_multiset(
        lost_df, "key_text", "request_seq", "error_code", "accepted_commit_time"
    ) == to_multiset(
        [("1", 2, "null_value", "1.0000000000"), ("4", 2, "null_value", None)]
    )


def test_watermarks_are_compared_numerically(spark, plan):
    values = ("9.0", "10", "10.0", "soon", "9.9", "10.0000000001")
    messages = get_watermark_messages(
        make_requests(spark, *(watermark("a", value) for value in values)), plan
    )
    assert to_multiset(messages.selectExpr("max(watermark)")) == to_multiset(
        [(Decimal("10.0000000001"),)]
    )
    assert to_multiset(
        watermarks.summarize_watermark_progress(messages, plan)
    ) == to_multiset([("a", 6, 3, 240_000_000), ("b", 0, 0, None), ("n", 0, 0, None)])


def test_delivery_audit_preserves_attempt_order_with_many_retries(spark):
    statuses = [(503, None, 200)[seq % 3] for seq in range(300)]
    rows = [
        {"request_seq": seq, "url_path": "/p", "reply_status": status}
        for seq, status in enumerate(statuses)
    ]
    rows += [
        {"request_seq": seq, "url_path": "/p", "reply_status": seq - 200, "body": ""}
        for seq in (400, 700)
    ]
    expected_statuses = ",".join(str(status or "none") for status in statuses)
    assert to_multiset(
        capture.audit_deliveries(make_df(spark, REQUEST_SCHEMA, rows[::-1]))
    ) == to_multiset(
        [
            (0, "/p", 299, 300, expected_statuses, 100, True),
            (400, "/p", 700, 2, "200,500", 1, False),
        ]
    )
