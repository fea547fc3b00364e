"""Tests that admission processes each event once and reuses results only for shared fields. Requests are synthetic."""

import json

import pytest
from pyspark.sql.functions import raise_error, when

from evenkeel.feed import decoding
from evenkeel.feed.admission import validate_events
from evenkeel.feed.changes import get_change_history, get_keyed_row_changes
from evenkeel.feed.ingest import get_rejections
from evenkeel.feed.inspection import extract_event_headers
from tests.support import (
    PARENTS,
    to_multiset,
    batch,
    make_parent_child_plan,
    make_requests,
    upsert,
)


@pytest.fixture(scope="module")
def plan(spark):
    return make_parent_child_plan(spark)


@pytest.fixture(scope="module")
def changes(spark, plan):
    return get_keyed_row_changes(
        validate_events(
            make_requests(spark, batch("a", upsert(PARENTS, id=1, name="n"))), plan
        )
    )


def get_plan_nodes(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out.split("\n\n(")


def test_events_are_decoded_and_validated_in_one_pass(changes, capsys):
    codes = ("invalid_topic", "source_table_not_mapped", "bad_value")
    assert (
        sum(
            any(code in node for code in codes)
            for node in get_plan_nodes(changes, capsys)
        )
        == 1
    )
    assert to_multiset(changes, "table_label", "key") == to_multiset([(PARENTS, ["1"])])


def test_commit_time_parsing_is_pruned_when_unused(changes, capsys):
    assert any(
        "decimal(29,10)" in node
        for node in get_plan_nodes(changes.select("commit_time"), capsys)
    )
    assert not any(
        "decimal(29,10)" in node
        for node in get_plan_nodes(changes.select("key", "cells"), capsys)
    )


def test_later_events_do_not_inherit_first_event_routing(spark, plan):
    source_fields = {
        "database_name": "db_a",
        "schema_name": "public",
        "table_name": "parents",
    }
    source = {"source": source_fields}
    topic = {"topic": f"db_a.{PARENTS}"}
    cases = [
        (source, topic, None, PARENTS),
        (
            source,
            {"source": source_fields | {"table_name": ' "parents"'}},
            None,
            PARENTS,
        ),
        (
            source,
            {"source": source_fields | {"table_name": "children"}},
            "mixed_source_tables",
            "public.children",
        ),
        (
            source,
            {"source": source_fields | {"database_name": "db_b"}},
            "source_database_mismatch",
            PARENTS,
        ),
        (
            source,
            {"source": source_fields | {"schema_name": 5}},
            "missing_source_field",
            None,
        ),
        (topic, topic | {"source": None}, "invalid_source", None),
        (
            source | {"topic": "db_a.x.y"},
            {"topic": "db_a.x.y"},
            "source_table_not_mapped",
            "x.y",
        ),
    ]
    change = {"key": [1], "after": {"id": 1, "name": "n"}}
    bodies = (
        json.dumps({"payload": [first | change, second | change], "length": 2})
        for first, second, _, _ in cases
    )
    requests = make_requests(spark, *(("a", body) for body in bodies))
    numbered_cases = list(enumerate(cases, start=1))

    assert to_multiset(
        get_rejections(validate_events(requests, plan)),
        "request_seq",
        "error_code",
        "error_pos",
    ) == to_multiset((seq, code, 1) for seq, (_, _, code, _) in numbered_cases if code)
    headers = extract_event_headers(requests).filter("event_pos = 1")
    assert to_multiset(
        headers.selectExpr("request_seq", "schema_name || '.' || table_name")
    ) == to_multiset((seq, label) for seq, (_, _, _, label) in numbered_cases)


def test_large_string_is_reassembled_after_chunked_parsing(spark, plan):
    name = ("x" * 1000 + '"é\\\n') * 21_000
    requests = make_requests(spark, batch("a", upsert(PARENTS, id=1, name=name)))
    assert [
        text == name
        for (text,) in to_multiset(get_change_history(requests, plan, PARENTS), "name")
    ] == [True]


def test_regular_batch_does_not_copy_table_definitions(spark, plan, monkeypatch):
    failing_expr = when(
        raise_error("the definitions were copied").isNull(), decoding.definitions(plan)
    )
    monkeypatch.setattr(decoding, "definitions", lambda plan: failing_expr)
    validated_df = validate_events(
        make_requests(spark, batch("a", upsert(PARENTS, id=1, name="n"))), plan
    )
    assert to_multiset(
        get_keyed_row_changes(validated_df), "table_label", "key"
    ) == to_multiset([(PARENTS, ["1"])])
