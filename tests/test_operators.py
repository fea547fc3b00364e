"""Tests comparing skew-resistant operators with naive reference implementations."""

import random
from functools import cache

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from evenkeel.operators.diff import summarize_diff, get_value_diffs, diff_rows
from evenkeel.operators.keyed import latest_per_key
from evenkeel.operators.lookup import Lookup, salted_join
from evenkeel.operators.running import (
    SLICE,
    Cuts,
    add_preceding_max,
    add_row_numbers,
    add_running_sums,
)
from evenkeel.plans.load_order import compute_row_load_levels, compute_table_load_levels
from evenkeel.sources.dataset import CATALOG_SCHEMA
from tests.support import to_multiset, definition, make_df, foreign_key_column


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with about two thirds of its rows in one group and some null groups and values."""
    rng = random.Random(3)
    groups = ["hot"] * 8 + ["a", "z", "é", None]
    rows = [
        (rng.choice(groups), sort_key, rng.choice([None, *range(-5, 50)]))
        for sort_key in rng.sample(range(10**6), 3000)
    ]
    return make_df(spark, "grp string, at bigint, value bigint", rows)


@pytest.mark.parametrize("group", [["grp"], []])
def test_running_aggregates_match_window_functions(skewed, group):
    window = Window.partitionBy(*group).orderBy("at")
    sums = add_running_sums(
        skewed, group, ["at"], {"total": col("value"), "number": lit(1)}
    )
    assert to_multiset(sums) == to_multiset(
        skewed.select(
            "*", zeroifnull(F.sum("value").over(window)), row_number().over(window)
        )
    )
    preceding_max = F.max("value").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    assert to_multiset(
        add_preceding_max(skewed, group, ["at"], {"most": col("value")})
    ) == to_multiset(skewed.select("*", preceding_max))


def test_hot_group_is_spread_across_slices(skewed):
    assert (
        max(
            to_multiset(
                Cuts.for_tasks(skewed, ["grp", "at"]).assign(skewed), SLICE
            ).values()
        )
        < 450
    )


def test_row_numbers_are_contiguous_when_ties_leave_empty_slices(spark):
    df = make_df(
        spark,
        "at int",
        [(min(max(i, 100), 900) if i % 9 else 500,) for i in range(1000)],
    )
    assert to_multiset(
        add_row_numbers(df, [], ["at"], "number"), "number"
    ) == to_multiset(zip(range(1, 1001)))


def test_add_row_numbers_handles_empty_input(skewed):
    assert add_row_numbers(skewed.filter("at < 0"), ["grp"], ["at"], "number").isEmpty()


def test_salted_join_matches_plain_join_and_spreads_hot_key(spark, skewed, setting):
    setting("spark.sql.adaptive.enabled", "false")
    lookup_df = make_df(
        spark,
        "grp string, label string",
        [("hot", "H1"), ("hot", "H2"), ("a", "A"), (None, "never")],
    )
    for how in ("inner", "left"):
        assert to_multiset(salted_join(skewed, lookup_df, ["grp"], how)) == to_multiset(
            skewed.join(lookup_df, "grp", how)
        )
    assert (
        len(
            to_multiset(
                salted_join(skewed, lookup_df, ["grp"])
                .filter("grp = 'hot'")
                .select(spark_partition_id())
            )
        )
        > 1
    )


def test_lookup_respects_broadcast_threshold(skewed, setting):
    lookup = Lookup.of(skewed)
    assert lookup.is_small
    setting("spark.sql.autoBroadcastJoinThreshold", "4k")
    assert not lookup.is_small


def test_latest_per_key_takes_all_columns_from_latest_row(spark):
    df = make_df(
        spark,
        "`a.b` int, at int, `v``` string",
        [(1, 1, "old"), (1, 2, None), (None, 1, "x"), (None, None, "y")],
    )
    assert to_multiset(
        latest_per_key(df, ["a.b"], ["at"], events=count("*"))
    ) == to_multiset([(1, 2, None, 2), (None, 1, "x", 2)])


def test_diff_distinguishes_null_from_null_string_and_is_symmetric(spark):
    source = make_df(
        spark,
        "id int, `it's` string",
        [(1, "same"), (2, None), (3, None), (4, "only here"), (5, "é")],
    )
    destination = make_df(
        spark,
        "id int, `it's` string",
        [(1, "same"), (2, None), (3, "NULL"), (5, "e\u0301"), (6, ""), (7, "")],
    )
    diff_df = diff_rows(source, destination, ["id"])
    assert to_multiset(get_value_diffs(diff_df, ["id"])) == to_multiset(
        [
            (3, "it's", "mismatching_row", "NULL", "NULL"),
            (4, "it's", "missing_row", "only here", None),
            (5, "it's", "mismatching_row", "é", "e\u0301"),
            (6, "", "extraneous_row", None, None),
            (7, "", "extraneous_row", None, None),
        ]
    )
    assert to_multiset(summarize_diff(diff_df)) == to_multiset([(5, 2, 2, 1, 2)])
    assert to_multiset(
        summarize_diff(diff_rows(destination, source, ["id"]))
    ) == to_multiset([(6, 2, 2, 2, 1)])


def test_row_load_levels_handle_long_chains_cycles_and_skew(spark, either_join):
    parents = {row_id: row_id - 1 for row_id in range(70)}
    parents |= {100: 101, 101: 102, 102: 100, 103: 100, 104: 103, 200: 200, 201: None}
    parents |= dict.fromkeys(range(300, 400), 5)
    expected = [("other", 5, 0, 5)]
    for row_id in parents:
        level, root = 0, row_id
        while level < 999 and parents[root] in parents and parents[root] != root:
            level, root = level + 1, parents[root]
        expected.append(
            ("x", row_id, level, root) if level < 999 else ("x", row_id, None, None)
        )
    df = make_df(
        spark,
        "db string, id bigint, up bigint",
        [("other", 5, 4), *(("x", *edge) for edge in parents.items())],
    )
    assert to_multiset(compute_row_load_levels(df, ["db"], "id", "up")) == to_multiset(
        expected
    )


@pytest.mark.parametrize("max_references_per_task", [1000, 1])
def test_table_load_levels_match_for_single_task_and_join_strategies(
    spark, max_references_per_task
):
    rng = random.Random(5)
    parents = {
        f"t{i}": {f"t{rng.randrange(i)}" for _ in range(min(i, 2))} for i in range(14)
    }

    @cache
    def compute_level(name):
        return max((compute_level(parent) + 1 for parent in parents[name]), default=0)

    expected = [
        ("x", name, len(parents[name]), compute_level(name)) for name in parents
    ]
    parents |= {
        "a": {"b", "t3"},
        "b": {"a"},
        "below": {"a", "t1"},
        "alone": {"alone", "absent"},
    }
    expected += [
        ("x", "a", 2, None),
        ("x", "b", 1, None),
        ("x", "below", 2, None),
        ("x", "alone", 0, 0),
    ]
    expected += [("y", "a", 1, 1), ("y", "b", 0, 0)]
    catalog = definition("y", "destination", "public.a", b=foreign_key_column("b"))
    catalog += definition("y", "destination", "public.b", id="int8")
    for name, referenced_tables in parents.items():
        catalog += definition(
            "x",
            "destination",
            f"public.{name}",
            id="int8",
            **{table: foreign_key_column(table) for table in referenced_tables},
        )
    levels = compute_table_load_levels(
        make_df(spark, CATALOG_SCHEMA, catalog), max_references_per_task
    )
    assert to_multiset(levels.drop("schema_name")) == to_multiset(expected)
