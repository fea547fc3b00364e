"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.plans.copies import SIDES, CopiedTable
from evenkeel.plans.feeds import FeedPlan
from evenkeel.sources.dataset import CATALOG_SCHEMA, FEED_START, MAPPINGS_SCHEMA
from evenkeel.sources.landing import REQUEST_SCHEMA

PARENTS = "public.parents"
CHILDREN = "public.children"
NOTES = "public.notes"


def make_df(spark, ddl, rows):
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def plain(value):
    """Normalize a value so it is hashable and compares equal across Spark and DuckDB."""
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def to_multiset(rows, *columns):
    """Convert a DataFrame, Arrow table or list of tuples to a multiset of tuples."""
    if hasattr(rows, "toArrow"):
        rows = (rows.select(*columns) if columns else rows).toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(rows[name].to_pylist() for name in columns or rows.column_names))
    return Counter(map(plain, rows))


def evaluate(spark, ddl, rows, expression):
    """Evaluate an expression on each row and return the results in input order."""
    return [
        plain(value)
        for value in make_df(spark, ddl, rows)
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    ]


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection


def definition(db_name, side, label, **columns):
    """Build catalog rows for one table. Each column spec is a type name or a (type name, extra fields dict) pair."""
    schema_name, table_name = label.split(".", 1)
    table_fields = {
        "db_name": db_name,
        "side": side,
        "schema_name": schema_name,
        "table_name": table_name,
    }
    rows = []
    for ordinal, (name, spec) in enumerate(columns.items(), start=1):
        type_name, fields = (spec, {}) if isinstance(spec, str) else spec
        defaults = {
            "type_kind": "base",
            "not_null": "pk_position" in fields,
            "is_unique": False,
        }
        rows.append(
            table_fields
            | defaults
            | {"column_name": name, "ordinal": ordinal, "type_name": type_name}
            | fields
        )
    return rows


def key(type_name="int8", position=1, **fields):
    return type_name, {"pk_position": position, **fields}


def foreign_key_column(table_name):
    return "int8", {"ref_schema": "public", "ref_table": table_name}


def make_plan(spark, tables_by_mapping, catalog, **overrides):
    """Build a plan with one mapping per ``tables_by_mapping`` entry. Mapping ``a`` belongs to database ``db_a``."""
    mappings = [
        {
            "mapping_id": mapping_id,
            "db_name": f"db_{mapping_id}",
            "table_labels": labels,
        }
        | overrides.get(mapping_id, {})
        for mapping_id, labels in tables_by_mapping.items()
    ]
    return FeedPlan(
        make_df(spark, MAPPINGS_SCHEMA, mappings),
        make_df(spark, CATALOG_SCHEMA, catalog),
    )


def make_parent_child_catalog(*db_names):
    """Build catalog rows for parents (with a unique and a generated column), children and notes (no primary key)."""
    rows = []
    for db_name in db_names:
        name_spec = ("text", {"not_null": True, "is_unique": True})
        size_spec = ("int8", {"generated_as": "char_length(name)"})
        rows += definition(
            db_name, "destination", PARENTS, id=key(), name=name_spec, size=size_spec
        )
        rows += definition(
            db_name,
            "destination",
            CHILDREN,
            id=key(),
            parent_id=foreign_key_column("parents"),
            born_at="timestamptz",
        )
        rows += definition(db_name, "destination", NOTES, text="text")
    return rows


def make_parent_child_plan(spark, **overrides):
    """Build a plan where mappings ``a`` and ``b`` cover children and parents, and ``n`` covers parents and notes."""
    tables_by_mapping = {
        "a": [CHILDREN, PARENTS],
        "b": [CHILDREN, PARENTS],
        "n": [PARENTS, NOTES],
    }
    return make_plan(
        spark,
        tables_by_mapping,
        make_parent_child_catalog("db_a", "db_b", "db_n"),
        **overrides,
    )


def upsert(table, **row):
    return {"topic": table, "key": [row["id"]] if "id" in row else [], "after": row}


def delete(table, row_id):
    return {"topic": table, "key": [row_id], "after": None}


def batch(mapping_id, *events):
    """Build a batch request, prefixing each event's topic with the mapping's database."""
    payload = [
        event | {"topic": f"db_{mapping_id}.{event['topic']}"} for event in events
    ]
    return mapping_id, json.dumps({"payload": payload, "length": len(payload)})


def watermark(mapping_id, value):
    return mapping_id, json.dumps({"resolved": value})


def make_requests(spark, *requests, first_seq=1):
    """Create a requests DataFrame from (mapping ID, body) pairs, with arrival times one minute apart."""
    rows = [
        (
            seq,
            FEED_START + timedelta(minutes=seq),
            f"/ingest/{mapping_id}",
            None,
            200,
            body,
        )
        for seq, (mapping_id, body) in enumerate(requests, start=first_seq)
    ]
    return make_df(spark, REQUEST_SCHEMA, rows)


def copied(spark, label, ddl, source_rows, destination_rows, **options):
    """Build a CopiedTable keyed on ``id`` from the given source and destination rows."""
    dfs_by_side = {
        side: make_df(spark, ddl, rows)
        for side, rows in zip(SIDES, (source_rows, destination_rows))
    }
    return CopiedTable(label, ["id"], dfs_by_side.__getitem__, **options)
