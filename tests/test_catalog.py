"""Tests for table lists, definitions, selection and dependency ordering within a mapping."""

import random

import duckdb
import pytest

from evenkeel.plain_sql import build_plain_sql
from evenkeel.plans.table_order import check_mappings
from evenkeel.sources.dataset import CATALOG_SCHEMA
from evenkeel.verify import catalog as catalogs
from evenkeel.verify import queries
from tests.support import (
    to_multiset,
    definition,
    make_df,
    key,
    make_plan,
    foreign_key_column,
)

TABLE_NAME_SCHEMA = "db_name string, schema_name string, table_name string"


@pytest.fixture(scope="module")
def random_catalog(spark, tmp_path_factory):
    """Write a catalog whose names, types, keys and collations vary between sides, and return its directory."""
    rng, rows = random.Random(11), []
    types = "text text text varchar bpchar text[] uuid int2 int8 int2[] bool json jsonb mood moods[] varbit".split()
    collations = [
        None,
        "C",
        "C.UTF-8",
        "en_US",
        "en_US.utf8",
        "sv_SE.ISO8859-1",
        "utf8mb4_bin",
    ]
    for db_index in range(150):
        for side in ("source", "destination", "Source"):
            for label in rng.sample(
                ["s.é", "s.É", "S.é", "s.a.b", "s.t", "pg_catalog.t"], 4
            ):
                columns = {}
                for position, name in enumerate(
                    rng.choice(["abc", "abc", "bac", "ab", "aB"]), start=1
                ):
                    type_name = rng.choice(types[:5] if rng.random() < 0.7 else types)
                    columns[name] = type_name, {
                        "type_kind": "enum" if "mood" in type_name else "base",
                        "pk_position": (
                            position if position < 3 and rng.random() < 0.85 else None
                        ),
                        "collation_name": rng.choice(collations),
                        "not_null": rng.random() < 0.9,
                    }
                rows += definition(f"db{db_index}", side, label, **columns)
    data_dir = tmp_path_factory.mktemp("catalog")
    make_df(spark, CATALOG_SCHEMA, rows).write.parquet(
        f"{data_dir}/catalog_columns.parquet"
    )
    return data_dir


@pytest.mark.parametrize(
    "name",
    [
        "compare_table_lists",
        "comparable_types",
        "key_collation_check",
        "comparable_columns",
        "verify_schema_only",
    ],
)
def test_catalog_jobs_match_reference_sql_on_random_catalog(
    spark, random_catalog, name
):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW catalog_columns AS FROM '{random_catalog}/catalog_columns.parquet/*.parquet'"
    )
    assert to_multiset(
        getattr(queries, name)(spark, str(random_catalog))
    ) == to_multiset(connection.sql(build_plain_sql(name)).fetchall())


def test_tables_match_by_exact_name_then_case_insensitively_in_byte_order(spark):
    names_by_side = {
        "source": ["tab", "Tab", "TAB", "taB"],
        "destination": ["tab", "tAb", "TAb", "other"],
    }
    rows = [
        row
        for side, names in names_by_side.items()
        for name in names
        for row in definition("x", side, f"s.{name}", id=key())
    ]
    pairs = catalogs.match_tables(make_df(spark, CATALOG_SCHEMA, rows))
    assert to_multiset(
        pairs, "table_name", "status", "destination_label"
    ) == to_multiset(
        [
            ("tab", "verified", "s.tab"),
            ("TAB", "verified", "s.TAb"),
            ("Tab", "verified", "s.tAb"),
            ("taB", "missing", None),
            ("other", "extraneous", "s.other"),
        ]
    )


def test_all_mappings_are_validated_and_topologically_sorted(spark):
    columns = {
        "tree": {
            "id": key(),
            "up": foreign_key_column("tree"),
            "far": foreign_key_column("unlisted"),
        },
        "leaf": {"id": key(), "tree": foreign_key_column("tree")},
        "log": {"text": "text"},
        "hen": {"id": key(), "egg": foreign_key_column("egg")},
        "egg": {"id": key(), "hen": foreign_key_column("hen")},
        "meal": {"egg": foreign_key_column("egg")},
    }
    tables_by_mapping = {
        "a": ["leaf", "log", "tree"],
        "b": ["hen", "egg", "meal", "tree"],
        "c": ["Tree", "leaf"],
    }
    rows = [
        row
        for mapping_id in tables_by_mapping
        for table in columns
        for row in definition(
            f"db_{mapping_id}", "destination", f"public.{table}", **columns[table]
        )
    ]
    plan = make_plan(
        spark,
        {
            mapping_id: [f"public.{table}" for table in tables]
            for mapping_id, tables in tables_by_mapping.items()
        },
        rows,
    )
    assert to_multiset(check_mappings(plan).drop("table_label")) == to_multiset(
        [
            *(
                ("a", 0, None, 3, 1),
                ("a", 1, "no_primary_key", 1, 3),
                ("a", 2, None, 2, 2),
            ),
            *(("b", position, "cycle", None, None) for position in range(3)),
            *(
                ("b", 3, None, None, None),
                ("c", 0, "missing_table", None, None),
                ("c", 1, None, None, None),
            ),
        ]
    )


def test_many_mappings_share_one_table_definition(spark):
    mapping_ids = [f"m{i}" for i in range(10_001)]
    catalog = [
        row
        for mapping_id in mapping_ids
        for row in definition(f"db_{mapping_id}", "destination", "s.t", id=key())
    ]
    (table,) = make_plan(spark, dict.fromkeys(mapping_ids, ["s.t"]), catalog).tables
    assert len(table.constraints) == 10_001
