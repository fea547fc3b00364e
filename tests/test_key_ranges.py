"""Tests for sharding, pagination, progress reports, digests and key checks."""

from datetime import date

import pytest

from evenkeel.verify import scans
from evenkeel.verify.digests import compare_digests, diff_by_hash
from evenkeel.verify.shards import Shards
from tests.support import to_multiset, make_df


def uuid_from_prefix(prefix):
    return f"{prefix:0<8}-0000-0000-0000-000000000000"


@pytest.mark.parametrize(
    ("held_as", "keys", "starts", "sizes"),
    [
        (
            "bigint",
            [-(2**63), 0, 2**63 - 1],
            [-(2**62) - 1, -2, 2**62 - 3],
            [1, 0, 1, 1],
        ),
        ("int", [5, 6], [6, 7, 8], [1, 1, 0, 0]),
        ("int", [2**31 - 2, 2**31 - 1], [2**31 - 1] * 3, [1, 0, 0, 1]),
        ("int", [5, 5], [], [2]),
        ("float", [-1.0, 0.25, 3.0], [0.0, 1.0, 2.0], [1, 1, 0, 1]),
        ("double", [0.0, float("inf")], [], [2]),
        ("double", [0.0, float("nan")], [], [2]),
        (
            "string",
            [uuid_from_prefix("7"), uuid_from_prefix("f"), "z"],
            [uuid_from_prefix(digit) for digit in "9bd"],
            [1, 0, 0, 2],
        ),
        ("string", ["a", "z"], [], [2]),
        ("date", [date(2026, 1, 1), date(2027, 1, 1)], [], [2]),
    ],
)
def test_equal_width_shards(spark, held_as, keys, starts, sizes):
    df = make_df(spark, f"db_name string, id {held_as}", [("x", key) for key in keys])
    expected = zip(range(1, 5), [None, *starts], [*starts, None], sizes)
    assert to_multiset(
        Shards.equal_width(df, "id", 4).sizes(df).drop("db_name")
    ) == to_multiset(expected)


def test_shard_count_must_be_at_least_one(spark):
    df = make_df(spark, "db_name string, id int", [("x", 1), ("x", 9)])
    assert to_multiset(Shards.equal_width(df, "id", 1).ranges()) == to_multiset(
        [("x", 1, None, None, "1 = 1")]
    )
    with pytest.raises(ValueError):
        Shards.equal_width(df, "id", 0)


def test_equal_size_shards_are_balanced_with_skewed_keys(spark):
    df = spark.range(400_000).selectExpr(
        "if(id < 0, 'y', 'x') AS db_name", "hex(id * id * id) AS key"
    )
    sizes = [
        size
        for (size,) in to_multiset(
            Shards.equal_size(df, "key", 8, "x").sizes(df), "source_rows"
        ).elements()
    ]
    assert sum(sizes) == 400_000
    assert sizes == pytest.approx([50_000] * 8, abs=4000)


def test_equal_size_returns_all_shards_for_empty_table(spark):
    df = make_df(spark, "db_name string, key string", [])
    sizes = Shards.equal_size(df, "key", 8, "x").sizes(df)
    assert to_multiset(sizes, "shard_no", "source_rows") == to_multiset(
        [(shard_no, 0) for shard_no in range(1, 9)]
    )


def test_keyset_pagination_reads_every_row_once(spark):
    keys = [(order_id, line_no) for order_id in (-1, 9, 10) for line_no in (1, 2, 10)]
    df = make_df(spark, "order_id bigint, line_no bigint", keys[::-1])
    key_columns = ["order_id", "line_no"]
    index = sorted(
        to_multiset(scans.build_page_index(df, [], key_columns, page_size=4))
    )
    assert index == [(1, -1, 1, 9, 1, 4), (2, 9, 2, 10, 2, 4), (3, 10, 10, 10, 10, 1)]
    pages = [
        scans.read_page(df, key_columns, cursor, page_size=4).collect()
        for cursor in [None, *(page[3:5] for page in index)]
    ]
    assert pages == [keys[:4], keys[4:8], keys[8:], []]
    assert (
        scans.read_page(df, key_columns, after=(-1, 2), start=0, end=10).collect()
        == keys[3:6]
    )


@pytest.mark.parametrize(
    ("letters", "reports"),
    [
        ("", [(1, 0, 0, 0, 0, 0, 0, True)]),
        ("+==+", [(1, 2, 2, 0, 0, 2, 2, True)]),
        (
            "=+-+!=+=",
            [
                (1, 2, 1, 0, 1, 1, 2, False),
                (2, 4, 2, 1, 1, 2, 2, False),
                (3, 5, 3, 1, 1, 3, 1, True),
            ],
        ),
    ],
)
def test_progress_reports_do_not_double_count_rows(spark, letters, reports):
    kinds = {
        "=": "matching_row",
        "!": "mismatching_row",
        "-": "missing_row",
        "+": "extraneous_row",
    }
    diff_df = make_df(
        spark, "id int, kind string", enumerate(kinds[letter] for letter in letters)
    )
    assert to_multiset(
        scans.build_progress_reports(diff_df, ["id"], every=2)
    ) == to_multiset(reports)


def test_digests_ignore_only_row_order(spark):
    rows = [("a", "b", ["x", None]), ("c", None, [])]
    cases = {
        "reordered": rows[::-1],
        "repeated": rows * 3,
        "absent": [],
        "empty for null": [rows[0], ("c", "", [])],
        "columns swapped": [rows[0], (None, "c", [])],
        "values swapped": [("c", "b", ["x", None]), ("a", None, [])],
        "boundary moved": [("ab", "", ["x", None]), rows[1]],
        "null moved": [("a", "b", [None, "x"]), rows[1]],
    }
    ddl = "case string, first string, second string, tags array<string>"
    source = make_df(spark, ddl, [(case, *row) for case in cases for row in rows])
    destination = make_df(
        spark,
        ddl,
        [
            (case, *row)
            for case, modified_rows in cases.items()
            for row in modified_rows
        ],
    )
    comparison_df = compare_digests(source, destination.repartition(3), ["case"])
    assert to_multiset(comparison_df, "case", "is_equal") == to_multiset(
        (case, case == "reordered") for case in cases
    )


def test_hash_diff_detects_differences_involving_nulls(spark):
    ddl = "id int, first string, second string"
    source = make_df(
        spark, ddl, [(1, "a", None), (2, "a", None), (3, None, None), (4, "a", "b")]
    )
    destination = make_df(
        spark, ddl, [(1, "a", None), (2, None, "a"), (3, "", None), (5, None, None)]
    )
    assert to_multiset(
        diff_by_hash(source, destination, ["id"]), "id", "mismatching_columns"
    ) == to_multiset([(2, ["first", "second"]), (3, ["first"]), (4, []), (5, [])])
