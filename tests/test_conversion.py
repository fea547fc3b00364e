"""Tests for default type mappings, override rules and type conversion."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from evenkeel.conversion.convert import count_conversion_losses, convert_table
from evenkeel.conversion.defaults import resolve_default_types
from evenkeel.conversion.rules import parse_rules, resolve_target_types
from evenkeel.functions.values import SqlType
from evenkeel.sources.dataset import CATALOG_SCHEMA
from tests.support import to_multiset, definition, make_df


def rule(column, source_type="int4", target_type="int2", table="s.t"):
    return {
        "table": table,
        "column": column,
        "source_type": source_type,
        "target_type": target_type,
    }


def test_default_mapping_flags_lossy_and_unsupported_types(spark):
    cases = {
        None: ("numeric", "ok"),
        "12,2": ("numeric(12,2)", "ok"),
        "4,-2": ("numeric(4,0)", "warning"),
        **dict.fromkeys(("9,10", "12", "a,b", ""), (None, "blocking")),
    }
    columns = {
        f"c{i}": ("numeric", {"type_args": args}) for i, args in enumerate(cases)
    }
    rows = definition(
        "x", "source", "s.t", mood=("mood", {"type_kind": "enum"}), **columns
    )
    resolved_df = resolve_default_types(make_df(spark, CATALOG_SCHEMA, rows))
    assert to_multiset(resolved_df, "target_type", "severity") == to_multiset(
        [*cases.values(), (None, "blocking")]
    )


def test_wildcard_rule_skips_columns_with_explicit_rules():
    rules = parse_rules(
        json.dumps(
            [
                rule("*"),
                rule("own", "text"),
                rule("wide", "int8", "text"),
                rule("a", table="s.u"),
            ]
        )
    )
    types = {"a": "int4", "own": "int4", "wide": "int8", "other": "int8"}
    assert resolve_target_types(rules, "s.t", types) == {
        "a": SqlType("int2"),
        "wide": SqlType("text"),
    }


@pytest.mark.parametrize(
    "rules",
    [[rule("a"), rule("a", target_type="text")], [rule(" ")], [rule("a", None)], [7]],
)
def test_duplicate_and_incomplete_rules_are_rejected(rules):
    with pytest.raises(ValueError):
        parse_rules(json.dumps(rules))


@pytest.mark.parametrize(
    ("held_as", "target", "kept", "changed", "lost"),
    [
        ("int", "int2", {-32768: -32768}, {}, [32768]),
        (
            "string",
            "int4",
            {"-7": -7},
            {"0042": 42, "+1": 1},
            [" 1", "1.0", "", "2147483648"],
        ),
        ("string", "varchar(2)", {"né": "né"}, {}, ["abc"]),
        (
            "string",
            "numeric(12,2)",
            {"1.500": Decimal("1.50"), "-0": 0},
            {"-0.005": Decimal("-0.01"), "0.004" + "9" * 42: 0},
            ["9999999999.995", "NaN", "1e2", ".5", "9" * 46],
        ),
        (
            "timestamp_ntz",
            "timestamp(3)",
            {datetime(2026, 3, 8, 2, 30): datetime(2026, 3, 8, 2, 30)},
            {datetime(1969, 12, 31, 23, 59, 59, 999500): datetime(1970, 1, 1)},
            [],
        ),
    ],
)
def test_conversion_preserves_changes_or_nulls_values(
    spark, held_as, target, kept, changed, lost
):
    expected = dict.fromkeys(lost) | kept | changed | {None: None}
    df = make_df(spark, f"id int, value {held_as}", enumerate(expected))
    target_types = {"value": SqlType.parse(target)}
    assert to_multiset(convert_table(df, target_types)) == to_multiset(
        enumerate(expected.values())
    )
    expected_report = (
        "value",
        1,
        len(lost),
        len(changed),
        len(kept),
        0 if lost else None,
    )
    assert to_multiset(count_conversion_losses(df, target_types, "id")) == to_multiset(
        [expected_report]
    )
