"""Tests for column expressions: clock values, timestamps, redaction, SQL literals and cross-type equality."""

import random
import struct
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from evenkeel.functions.clock import (
    format_clock,
    parse_clock,
    format_instant,
    millis_between,
    parse_instant,
)
from evenkeel.functions.equality import get_comparison, widen_float
from evenkeel.functions.expressions import is_in
from evenkeel.functions.text import redact_uris
from evenkeel.functions.values import sql_literal
from evenkeel.functions.variants import allow_duplicate_json_keys
from tests.support import evaluate


def assert_string_cases(spark, function, cases):
    assert evaluate(spark, "x string", zip(cases), function(col("x"))) == list(
        cases.values()
    )


def test_clock_values_are_exact_and_have_ten_decimals(spark):
    cases = {
        " 9\n": "9.0000000000",
        "0": "0.0000000000",
        "0.0000000001": "0.0000000001",
        "9999999999999999999.1": "9999999999999999999.1000000000",
        **dict.fromkeys(("1" * 20, "1.12345678901", "1.", "-1", "1e3", "", None)),
    }
    assert_string_cases(spark, lambda text: format_clock(parse_clock(text)), cases)


def test_millis_between_rounds_down(spark):
    cases = {
        "1999999.9999999999": 0,
        "2000000": 1,
        "999999.9999999999": -1,
        "9" * 19: 9_999_999_999_998,
    }
    assert_string_cases(
        spark,
        lambda text: millis_between(parse_clock(lit("1000000")), parse_clock(text)),
        cases,
    )


def test_parse_instant_requires_date_and_time_and_defaults_to_utc(spark):
    cases = {
        "2026-05-11T04:05:06": "2026-05-11T04:05:06.000000Z",
        "2026-05-11 04:05Z": "2026-05-11T04:05:00.000000Z",
        "2026-05-11T04:05:06.1234567+0530": "2026-05-10T22:35:06.123456Z",
        "1969-12-31T23:59:59.5Z": "1969-12-31T23:59:59.500000Z",
        **dict.fromkeys(
            ("2026-05-11", "2026-02-30T00:00:00Z", "2026-05-11T25:00:00", "now", "")
        ),
    }
    assert_string_cases(spark, lambda text: format_instant(parse_instant(text)), cases)


def test_redact_uris_masks_only_passwords(spark):
    # All hosts and passwords are dummy values.
    cases = {
        "at pg://u:p@ss:w@h:1/db, then": "at pg://u:redacted@h:1/db, then",
        "(pg://u:@h?a=1&pwd=).": "(pg://u:redacted@h?a=1&pwd=redacted).",
        "pg://h?pass=w&Password=x&xpass=y#pwd=z": "pg://h?pass=redacted&Password=x&xpass=y#pwd=z",
        "'a://h/?password=x'b+c://h?sslpassword=y;": "'a://h/?password=redacted'b+c://h?sslpassword=redacted;",
        **{
            text: text
            for text in (
                "pg://u@h:1/a:b@c",
                "password=x u:p@h",
                "1://u:p@h",
                "a://",
                "",
                None,
            )
        },
    }
    assert_string_cases(spark, redact_uris, cases)
    assert_string_cases(
        spark, redact_uris, {redacted: redacted for redacted in cases.values()}
    )


def test_is_in_handles_special_characters(spark):
    texts = ["it's", "back\\slash", "${env:HOME}", "line\nbreak", "é"]
    assert evaluate(spark, "x string", zip([*texts, "other"]), is_in("x", texts)) == [
        True
    ] * 5 + [False]


@pytest.mark.parametrize(
    ("held_as", "value", "written"),
    [
        ("string", "it's \\ NULL", "'it''s \\ NULL'"),
        ("string", None, "NULL"),
        ("bigint", -(2**63), "-9223372036854775808"),
        ("double", float("nan"), "'NaN'"),
        ("binary", b"\x00\xff", "'\\x00ff'"),
        ("array<string>", ['a"b', None, "NULL"], """'{"a\\"b",NULL,"NULL"}'"""),
    ],
)
def test_sql_literals(spark, held_as, value, written):
    data_type = StructType.fromDDL(f"x {held_as}")[0].dataType
    assert evaluate(
        spark, f"x {held_as}", [(value,)], sql_literal(col("x"), data_type)
    ) == [written]


@pytest.mark.parametrize(
    ("types", "ddl", "equal", "unequal"),
    [
        (
            ("numeric", "numeric"),
            "a string, b string",
            [
                ("1.50", "+01.5"),
                ("-0.0", "0"),
                ("NaN", "NaN"),
                ("9" * 46, "9" * 46 + ".00"),
                (None, None),
            ],
            [
                ("100", "1"),
                ("9" * 46, "9" * 45 + "8"),
                ("1e2", "100"),
                ("-1", "1"),
                ("0", None),
            ],
        ),
        (
            ("json", "jsonb"),
            "a string, b string",
            [
                ('{"a":1.0,"b":"\\u00e9"}', '{ "b":"é", "a":10e-1 }'),
                ('{"a":0,"a":-0}', '{"a":0.0}'),
                ("{", "{"),
            ],
            [
                ("[1,2]", "[2,1]"),
                ("1", '"1"'),
                ("null", None),
                ("{", "{ "),
                ("{}", "{}}"),
                ("1" * 50, "1" * 49 + "2"),
            ],
        ),
        (
            ("int2", "bool"),
            "a smallint, b boolean",
            [(1, True), (0, False), (None, None)],
            [(2, True), (0, None)],
        ),
        (
            ("float4", "float8"),
            "a float, b double",
            [
                (0.1, 0.1),
                (-0.0, 0.0),
                (float("nan"), float("nan")),
                (float("-inf"), float("-inf")),
            ],
            [(0.1, 0.10000000149011612), (float("nan"), None)],
        ),
        (
            ("float4[]", "float8[]"),
            "a array<float>, b array<double>",
            [([0.1, None],) * 2],
            [([0.1], [0.1, None])],
        ),
        (
            ("varbit", "text"),
            "a string, b string",
            [("01", "other"), (None, None)],
            [("01", None)],
        ),
        (
            ("timestamp", "timestamptz"),
            "a timestamp_ntz, b timestamp",
            [(datetime(2026, 3, 8, 2, 30),) * 2],
            [(datetime(2026, 1, 1), datetime(2026, 1, 1, microsecond=1))],
        ),
    ],
)
def test_equality_compares_values_not_representations(
    spark, types, ddl, equal, unequal
):
    allow_duplicate_json_keys(spark)
    is_equal = get_comparison(*types).same(col("a"), col("b"))
    assert evaluate(spark, ddl, equal + unequal, is_equal) == [True] * len(equal) + [
        False
    ] * len(unequal)


def test_widen_float_uses_shortest_decimal_representation(spark):
    rng = random.Random(1)
    floats = [
        value
        for _ in range(3000)
        if np.isfinite(value := struct.unpack("f", rng.randbytes(4))[0])
    ]
    widened = evaluate(spark, "x float", zip(floats), widen_float(col("x")))
    assert widened == [float(str(np.float32(value))) for value in floats]
