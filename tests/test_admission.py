"""Tests for request parsing, routing and validation. All bodies are synthetic, and many are deliberately malformed."""

import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from evenkeel.feed import inspection
from evenkeel.feed.admission import validate_events, get_watermark_messages
from evenkeel.feed.changes import get_change_history
from evenkeel.feed.ingest import QUARANTINE_TABLE, ingest, get_rejections
from evenkeel.feed.shadows import read_shadow
from tests import admission_model
from tests.support import (
    CHILDREN,
    NOTES,
    PARENTS,
    to_multiset,
    batch,
    definition,
    delete,
    make_parent_child_plan,
    key,
    make_plan,
    make_requests,
    upsert,
)

EDGE_CASE_VALUES = (
    *(
        "null",
        "true",
        "0",
        "12.0",
        "1e2",
        "12.50",
        "9223372036854775808",
        "9" * 45,
        "[]",
        "[1.10,2]",
        "{}",
        '{"a":1}',
    ),
    *(
        '""',
        '" "',
        '"+7"',
        '"007"',
        '" 7"',
        '"7\\n"',
        '"x"',
        '"\\u0064"',
        '" u\\t"',
        '"U"',
        '"a.b"',
        '"a..b"',
    ),
    *(
        '"2026-02-30T00:00:00Z"',
        '"2026-05-11"',
        '"2026-05-11T01:02:03"',
        '"2026-05-11 01:02+05:30"',
        '": 1.5,"',
    ),
)


@pytest.fixture(scope="module")
def plan(spark):
    return make_parent_child_plan(spark)


def random_request(rng):
    """Fuzz a valid request by randomly omitting fields, duplicating them or substituting edge-case values."""
    mapping_id = rng.choice("aabbnnx")
    table = rng.choice(["parents", "notes" if mapping_id == "n" else "children"])

    def maybe_corrupt(text):
        return rng.choice(EDGE_CASE_VALUES) if rng.random() < 0.025 else text

    def make_json_object(**fields):
        pairs = [
            (name, maybe_corrupt(text))
            for name, text in fields.items()
            for _ in range(rng.choices((0, 1, 2), (1, 60, 3))[0])
        ]
        return "{" + ",".join(f'"{name}": {text}' for name, text in pairs) + "}"

    def make_event():
        row_id = rng.choice(("{}", '"{}"')).format(
            rng.choice((1, 2, 3, 4, 2**53 + 1)) + 10 * rng.randrange(30)
        )
        name = rng.choices(
            (table, f' \\"{table}\\"\\u00a0', "parents", table.upper()), (60, 6, 1, 1)
        )[0]
        database = rng.choices(
            (f"db_{mapping_id}", f"db_{mapping_id} ", "db_z"), (80, 2, 1)
        )[0]
        source = make_json_object(
            database_name=f'"{database}"',
            schema_name='"public"',
            table_name=f'"{name}"',
        )
        routing_fields = (
            {"source": source}
            if rng.random() < 0.5
            else {"topic": f'" {database}.public.{name}"'}
        )
        is_delete = rng.random() < 0.15
        text = rng.choice(EDGE_CASE_VALUES[1:])
        row = make_json_object(
            id=row_id,
            name=text,
            text=text,
            parent_id="5",
            born_at='"2026-05-11T01:02:03.000004-02:00"',
        )
        op = {"op": '"d"' if is_delete else '"u"'} if rng.random() < 0.6 else {}
        positional_key = "[]" if table == "notes" else f"[{maybe_corrupt(row_id)}]"
        return make_json_object(
            **routing_fields,
            **op,
            key=rng.choice((positional_key, make_json_object(id=row_id))),
            after="null" if is_delete else row,
        )

    events = [
        maybe_corrupt(make_event())
        for _ in range(rng.choices((0, 1, 2, 3), (1, 30, 20, 10))[0])
    ]
    body = make_json_object(payload=f"[{','.join(events)}]", length=str(len(events)))
    return (
        mapping_id,
        rng.choices(
            (
                maybe_corrupt(body),
                make_json_object(resolved='"1.0"'),
                body + "}",
                body[:-1],
            ),
            (90, 8, 1, 1),
        )[0],
    )


def test_ingest_matches_sequential_reference_model(spark, plan, store):
    rng = random.Random(7)
    requests = [random_request(rng) for _ in range(4000)]
    tables_by_mapping = {
        mapping_id: mapping.table_labels
        for mapping_id, mapping in plan.mappings.items()
    }
    expected_rejections, expected_shadows = admission_model.apply_requests(
        requests, tables_by_mapping
    )
    assert len({code for _, _, code, _ in expected_rejections}) == 27

    snapshot = ingest(store.begin("ingest"), plan, make_requests(spark, *requests))
    assert to_multiset(
        snapshot.read(QUARANTINE_TABLE),
        "request_seq",
        "stage",
        "error_code",
        "error_pos",
    ) == to_multiset(expected_rejections)
    for label, (_, columns) in admission_model.TABLES.items():
        assert to_multiset(
            read_shadow(snapshot, plan, label), "mapping_id", *columns
        ) == to_multiset(expected_shadows[label])


def test_only_strict_json_is_accepted(spark):
    errors_by_body = {
        None: "invalid_json",
        "": "invalid_json",
        "{'resolved':'1'}": "invalid_json",
        '{"resolved":"1",}': "invalid_json",
        '{"resolved":"1"} {}': "invalid_json",
        '{"resolved":"1"},{"x":0}': "invalid_json",
        '{"resolved":"1"}] [': "invalid_json",
        '{"resolved":"1","x":NaN}': "invalid_json",
        '{"resolved":"1","x":01.5}': "invalid_json",
        "1.5": "expected_object",
        '{"resolved":1.5}': "invalid_resolved",
        '{"resolved":"1","resolved":null}': "invalid_resolved",
        '{"Resolved":"1"}': "unsupported_shape",
        '{"payload":1.5,"length":2}': "missing_payload",
        '{"payload":[1],"length":1.0}': "missing_length",
        ' {"resolved":null,"resolved":" 1 ","payload":7}\n': None,
    }
    classified_df = inspection.request_kinds(
        make_requests(spark, *(("a", body) for body in errors_by_body))
    )
    assert to_multiset(classified_df, "request_seq", "error_code") == to_multiset(
        enumerate(errors_by_body.values(), start=1)
    )


def test_errors_are_prioritized_by_stage_before_event_position(spark, plan):
    bad_value = upsert(PARENTS, id="x", name="n")
    wrong_key_length = upsert(PARENTS, id=1, name="n") | {"key": [1, 2]}
    requests = make_requests(
        spark,
        batch(
            "a", bad_value, wrong_key_length, upsert(CHILDREN, id=1), {"topic": PARENTS}
        ),
        batch("a", bad_value, wrong_key_length, upsert(CHILDREN, id=1)),
        batch("a", bad_value, wrong_key_length),
        batch("a", upsert(PARENTS, id="x")),
        batch("unknown", {"topic": PARENTS}),
    )
    assert to_multiset(get_rejections(validate_events(requests, plan))) == to_multiset(
        [
            (1, "event", "missing_operation", 400, 3),
            (2, "route", "mixed_source_tables", 400, 2),
            (3, "route", "invalid_primary_key_count", 400, 1),
            (4, "store", "bad_value", 500, 0),
            (5, "mapping", "unknown_mapping", 404, None),
        ]
    )


def test_all_invalid_values_are_reported(spark, plan):
    requests = make_requests(
        spark,
        batch(
            "a", upsert(PARENTS, id=1, name="fine"), upsert(PARENTS, id=1.5, size=True)
        ),
        batch("n", delete(NOTES, 1) | {"key": []}),
        batch("a", delete(PARENTS, None)),
    )
    assert to_multiset(
        inspection.find_invalid_values(validate_events(requests, plan)),
        "event_pos",
        "column_name",
        "problem",
    ) == to_multiset(
        [
            (1, "id", "bad_value"),
            (1, "name", "null_value"),
            (1, "size", "bad_value"),
            (0, "", "keyless_delete"),
        ]
    )


def test_prefilters_match_unicode_escaped_names(spark, plan):
    _, body = batch("a", upsert(PARENTS, id=1, name="n"))
    requests = make_requests(
        spark,
        ("a", body.replace("parents", "\\u0070arents")),
        ("a", '{"\\u0072esolved":"9.5"}'),
    )
    assert to_multiset(
        get_change_history(requests, plan, PARENTS), "id"
    ) == to_multiset([(1,)])
    assert to_multiset(
        get_watermark_messages(requests, plan), "watermark"
    ) == to_multiset([(Decimal("9.5"),)])


def test_values_of_all_types_are_decoded_without_loss(spark):
    columns = {
        "small": ("int2", "-7", -7),
        "flag": ("bool", "true", True),
        "ratio": ("float8", "1e-3", 0.001),
        "price": (
            ("numeric", {"type_args": "30,2"}),
            "12345678901234567890123.55",
            Decimal("12345678901234567890123.55"),
        ),
        "wide": ("numeric", "1" * 45 + ".50", "1" * 45 + ".50"),
        "day": ("date", '"2026-05-11"', date(2026, 5, 11)),
        "wall": (
            "timestamp",
            '"2026-03-08T02:30:00.000001"',
            datetime(2026, 3, 8, 2, 30, 0, 1),
        ),
        "token": (
            "uuid",
            '"0A000000-0000-0000-0000-00000000000B"',
            "0a000000-0000-0000-0000-00000000000b",
        ),
        "raw": ("bytea", '"\\\\x00ff"', b"\x00\xff"),
        "doc": ("jsonb", '"text"', '"text"'),
        "tags": ("text[]", '["a", null, 1.50]', ("a", None, "1.50")),
        "odd.name": ("int8[]", '[1, "2"]', (1, 2)),
    }
    catalog = definition(
        "db_a",
        "destination",
        "public.t",
        id=key(),
        **{name: spec[0] for name, spec in columns.items()},
    )
    typed_plan = make_plan(spark, {"a": ["public.t"]}, catalog)

    def make_upsert_request(values):
        row = ",".join(f'"{name}":{text}' for name, text in values.items())
        return "a", batch("a", upsert("public.t", id=1, more=0))[1].replace(
            '"more": 0', row
        )

    invalid_values = {
        "small": "40000",
        "day": '"2026-13-01"',
        "token": '"x"',
        "raw": '"00"',
        "odd.name": "[1.5]",
        "tags": "1.5",
    }
    valid_request = make_upsert_request(
        {name: spec[1] for name, spec in columns.items()}
    )
    requests = make_requests(
        spark,
        valid_request,
        *(make_upsert_request({name: text}) for name, text in invalid_values.items()),
    )
    assert to_multiset(
        get_change_history(requests, typed_plan, "public.t")
    ) == to_multiset(
        [(1, 0, "a", "U", None, 1, *(spec[2] for spec in columns.values()))]
    )


def test_plan_without_tables_rejects_batches_and_accepts_watermarks(spark):
    requests = make_requests(
        spark, batch("a", upsert(PARENTS, id=1)), ("a", json.dumps({"resolved": "1"}))
    )
    validated_df = validate_events(requests, make_plan(spark, {"a": [PARENTS]}, []))
    assert to_multiset(validated_df, "request_seq", "error_code") == to_multiset(
        [(1, "source_table_not_mapped"), (2, None)]
    )
