"""Tests that the single typed parse for regular batches matches the general decoder. All requests are synthetic."""

import json

import pytest
from pyspark.sql.functions import struct, substring, to_json, try_parse_json

from evenkeel.feed import regular
from evenkeel.feed.admission import validate_events
from evenkeel.functions import variants
from tests.support import to_multiset, definition, key, make_plan, make_requests

ITEMS = "public.items"
PAIRS = "public.pairs"
LOG = "public.log"
SOURCE = '"source":{"database_name":"db_a","schema_name":"public","table_name":"items","ts_hlc":"7.5"}'
TOPIC = '"topic":"db_a.public.items","updated":"8"'
ROW = '"after":{"id":1,"name":"n","small":2,"at":"2026-05-11T01:02:03Z","price":"1","flag":true}'
UPSERT = f'{{{SOURCE},"op":"u","key":{{"id":1}},{ROW}}}'
DELETE = f'{{{SOURCE},"op":"d","key":{{"id":1}}}}'
IMPLICIT_OP_EVENTS = (
    f'{{{TOPIC},"key":[1],{ROW}}}',
    f'{{{TOPIC},"key":[1],"after":null}}',
)
COMPOSITE_KEY_EVENT = '{"topic":"db_a.public.pairs","op":"d","key":["n",1]}'
KEYLESS_EVENT = '{"topic":"db_a.public.log","op":"u","key":[],"after":{"small":2}}'
EDGE_CASE_VALUES = (
    *(
        "null",
        '""',
        '" "',
        "true",
        "0",
        "-0",
        "5",
        '"5"',
        '" 5"',
        "1.0",
        "12.50",
        "1e2",
        "1e999",
        "70000",
        "9" * 20,
    ),
    *(
        "9" * 45,
        "[]",
        "[1]",
        "[1.0]",
        "[1,2]",
        "{}",
        '{"b":1.10,"a":2}',
        "NaN",
        "'x'",
        "01",
        '"\\ud800"',
        '"\\q"',
    ),
    *('"d"', '" u"', '"2026-02-30T00:00:00Z"', '"20260511T0102"', '" items"', '"log"'),
)
JSON_FIELDS = (
    *(
        '"id":1',
        '"name":"n"',
        '"small":2',
        '"at":"2026-05-11T01:02:03Z"',
        '"price":"1"',
        '"flag":true',
        '"op":"u"',
    ),
    *(
        '"key":{"id":1}',
        '"key":[1]',
        '"key":[]',
        '"ts_hlc":"7.5"',
        '"updated":"8"',
        '"table_name":"items"',
    ),
    *(
        '"database_name":"db_a"',
        '"topic":"db_a.public.items"',
        '"after":null',
        SOURCE,
        ROW,
    ),
)


@pytest.fixture(scope="module")
def plan(spark):
    name_column = ("text", {"not_null": True})
    item_columns = {
        "name": name_column,
        "id": key(),
        "small": "int2",
        "at": "timestamptz",
        "price": "numeric",
        "flag": "bool",
    }
    catalog = [
        *definition("db_a", "destination", ITEMS, **item_columns),
        *definition(
            "db_a", "destination", PAIRS, id=key("int4", 2), name=key("text", 1)
        ),
        *definition("db_a", "destination", LOG, small="int2", price="int8"),
    ]
    return make_plan(spark, {"a": [ITEMS, PAIRS, LOG]}, catalog)


def make_body(*events):
    return f'{{"payload":[{",".join(events)}],"length":{len(events)}}}'


def regular_bodies():
    return [
        make_body(UPSERT, DELETE),
        make_body(*IMPLICIT_OP_EVENTS),
        make_body(COMPOSITE_KEY_EVENT),
        json.dumps(json.loads(make_body(KEYLESS_EVENT)), indent=1),
    ]


def edge_case_bodies():
    for event in (
        UPSERT,
        DELETE,
        *IMPLICIT_OP_EVENTS,
        COMPOSITE_KEY_EVENT,
        KEYLESS_EVENT,
    ):
        mutated_events = [
            event.replace('["n",', f"[{value},") for value in EDGE_CASE_VALUES
        ]
        mutated_events += [
            f'{event[:-1]},"source":null}}',
            "null",
            "5",
            event.replace("items", "pairs"),
        ]
        for field in JSON_FIELDS:
            name = field.partition(":")[0]
            mutated_events += [
                event.replace(field, f"{name}:{value}") for value in EDGE_CASE_VALUES
            ]
            mutated_events += [
                event.replace(field, replacement)
                for replacement in ('"x":0', f"{field},{name}:null", field.upper())
            ]
        for mutated_event in dict.fromkeys(mutated_events):
            yield from (make_body(mutated_event), make_body(event, mutated_event))
    valid_body = make_body(UPSERT)
    yield from (
        valid_body + suffix
        for suffix in ("}", "]}", ",1", ",{}", '],"x":[0', valid_body)
    )
    yield from (
        f"{valid_body[:-1]},{extra_field}}}"
        for extra_field in (
            '"resolved":null',
            '"resolved":"1"',
            '"length":1.0',
            '"unfit":1',
        )
    )
    yield from (f"[{valid_body}]", valid_body[:-1], make_body(), "", None)


def collect_outcomes(validated_df):
    columns = sorted(
        set(validated_df.columns)
        - {"row", "positional_key", "key_members", "table_columns"}
    )
    return to_multiset(validated_df.select(to_json(struct(*columns))))


def test_regular_batches_do_not_require_general_decoder(spark, plan, monkeypatch):
    monkeypatch.setattr(
        variants, "parse_document", lambda text: try_parse_json(substring(text, 1, 1))
    )
    validated_df = validate_events(
        make_requests(spark, *(("a", body) for body in regular_bodies())), plan
    )
    assert to_multiset(
        validated_df.filter("accepted"), "request_seq", "op", "key"
    ) == to_multiset(
        [
            (1, "U", ["1"]),
            (1, "D", ["1"]),
            (2, "U", ["1"]),
            (2, "D", ["1"]),
            (3, "D", ["n", "1"]),
            (4, "U", None),
        ]
    )


def test_fast_path_matches_general_decoder_on_edge_cases(spark, plan):
    requests = make_requests(
        spark,
        *(("a", body) for body in (*regular_bodies(), *edge_case_bodies())),
        ("x", make_body(UPSERT)),
    )
    actual = collect_outcomes(validate_events(requests, plan))
    expected = collect_outcomes(validate_events(requests, plan, as_sent=True))
    assert (list(actual - expected), list(expected - actual)) == ([], [])


def test_tables_exceeding_typed_column_limit_decode_identically(
    spark, plan, monkeypatch
):
    requests = make_requests(spark, *(("a", body) for body in regular_bodies()))
    expected = collect_outcomes(validate_events(requests, plan))
    monkeypatch.setattr(regular, "MAX_TYPED_COLUMNS", 2)
    assert len(regular.get_fast_path_layouts(plan.tables)) == 1
    assert collect_outcomes(validate_events(requests, plan)) == expected


def test_only_changes_option_preserves_validation_results_and_values(spark, plan):
    requests = make_requests(
        spark,
        *(("a", body) for body in (*regular_bodies(), *edge_case_bodies())),
        ("x", make_body(UPSERT)),
    )
    changes = validate_events(requests, plan, only_changes=True)
    actual = collect_outcomes(changes)
    expected = collect_outcomes(
        validate_events(requests, plan, as_sent=True).select(*changes.columns)
    )
    assert (list(actual - expected), list(expected - actual)) == ([], [])
