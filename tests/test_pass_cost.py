"""Tests for the shuffle cost of a reconcile pass and the preceding ingestion. All rows are synthetic."""

import re

from evenkeel.operators.keyed import latest_per_long_key
from evenkeel.reconcile.constraints import find_missing_parents
from tests.support import (
    CHILDREN,
    PARENTS,
    to_multiset,
    definition,
    make_df,
    key,
    make_plan,
    foreign_key_column,
)


def test_foreign_keys_are_checked_in_one_shuffle(spark, setting, capsys):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    foreign_keys = {f"link_{i:02d}": foreign_key_column("parents") for i in range(70)}
    catalog = [
        *definition("db_a", "destination", PARENTS, id=key()),
        *definition("db_a", "destination", CHILDREN, id=key(), **foreign_keys),
    ]
    plan = make_plan(spark, {"a": [PARENTS, CHILDREN]}, catalog)
    valid_row = {"mapping_id": "a"} | dict.fromkeys(foreign_keys, 1)
    fk_overrides = {
        "link_00": 7,
        "link_05": None,
        "link_63": 7,
        "link_64": 8,
        "link_69": 7,
    }
    children = [
        valid_row | {"id": 1},
        valid_row | fk_overrides | {"id": 2},
        valid_row | fk_overrides | {"id": 3},
    ]
    ddl = "mapping_id string, id bigint"
    table_dfs = {
        PARENTS: make_df(spark, ddl, [("a", 1), ("a", 2), ("b", 7)]),
        CHILDREN: make_df(
            spark, ddl + "".join(f", {name} bigint" for name in foreign_keys), children
        ),
    }
    missing_parents_df = find_missing_parents(
        {table: table_dfs[table.label] for table in plan.tables}, plan
    )
    missing_parents_df.explain()
    assert re.findall(r"Exchange|Sort", capsys.readouterr().out) == ["Exchange"]
    assert to_multiset(
        missing_parents_df,
        "mapping_id",
        "table_label",
        "column_name",
        "parent_label",
        "value_text",
    ) == to_multiset(
        ("a", CHILDREN, name, PARENTS, str(value))
        for name, value in fk_overrides.items()
        if value
    )


def test_hot_key_is_deduplicated_before_shuffle_without_max_by(spark, capsys):
    df = spark.range(0, 1000, 1, 4).selectExpr(
        "string(id % 2) AS part", "array(string(id % 2)) AS key", "id"
    )
    latest_df = latest_per_long_key(df, "part", ["key"], ["id"])
    latest_df.explain()
    plan = capsys.readouterr().out
    assert (
        re.search(r"(?s)Exchange.*WindowGroupLimit.*Partial", plan)
        and "max_by" not in plan
    )
    assert to_multiset(latest_df) == to_multiset([("0", ["0"], 998), ("1", ["1"], 999)])
