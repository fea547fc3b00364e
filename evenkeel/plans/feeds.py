"""Mappings and the definitions of the destination tables that they list.

A *mapping* links one change feed to one database and lists the tables to keep in sync. Typed
DataFrames need their schemas at planning time, so the mappings and the distinct table definitions
are collected into Python objects. Their size does not depend on the data volume of the feeds or tables.
"""

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, collect_list, expr, sort_array, struct

from evenkeel.functions.expressions import any_of, is_in, translate
from evenkeel.functions.text import table_label
from evenkeel.functions.values import SqlType
from evenkeel.operators.frames import coalesce_if_single_partition, create_small_df
from evenkeel.operators.lookup import salted_join
from evenkeel.plans.tables import ColumnSpec, Constraints, FeedTable

# Per-mapping data is broadcast for up to this many mappings; above that, a salted join is used.
BROADCAST_MAPPINGS = 100_000

PATH_PREFIX = "/ingest/"

_COLUMN_METADATA_FIELDS = (
    *("ordinal", "column_name", "schema_name", "type_name", "type_args", "not_null"),
    *("pk_position", "is_unique", "generated_as", "ref_schema", "ref_table"),
)


@dataclass(frozen=True)
class Mapping:
    """The configuration of one change feed. ``starting_cursor`` is the clock value of its initial scan."""

    mapping_id: str
    db_name: str
    starting_cursor: str | None
    table_labels: Sequence[str]


class FeedPlan:
    """The configuration of a run, built from a mappings table and a column catalog."""

    def __init__(self, mappings_df: DataFrame, catalog_df: DataFrame):
        self.spark = mappings_df.sparkSession
        self.mapping_rows = mappings_df
        self.catalog = catalog_df

    @cached_property
    def mappings(self) -> dict[str, Mapping]:
        """The mappings, keyed by ``mapping_id``."""
        mappings_df = self.mapping_rows.select(
            "mapping_id", "db_name", "starting_cursor", "table_labels"
        )
        rows = sorted(mappings_df.collect(), key=lambda row: row.mapping_id)
        if len({row.mapping_id for row in rows}) < len(rows):
            raise ValueError("two mappings have the same mapping_id")
        return {row.mapping_id: Mapping(*row) for row in rows}

    @property
    def databases(self) -> set[str]:
        return {mapping.db_name for mapping in self.mappings.values()}

    @property
    def labels(self) -> set[str]:
        """The table labels listed by at least one mapping."""
        return {
            label
            for mapping in self.mappings.values()
            for label in mapping.table_labels
        }

    @cached_property
    def tables(self) -> list[FeedTable]:
        """The listed tables that exist in the destination catalog."""
        sorted_columns = sort_array(
            collect_list(struct(*_COLUMN_METADATA_FIELDS))
        ).alias("columns")
        per_table_df = (
            coalesce_if_single_partition(self.listed_columns())
            .groupBy("db_name", "table_label")
            .agg(sorted_columns)
        )
        distinct_df = per_table_df.groupBy("table_label", "columns").agg(
            collect_list("db_name")
        )
        definitions = {}
        for label, column_rows, db_names in distinct_df.collect():
            definitions |= dict.fromkeys(
                ((db_name, label) for db_name in db_names),
                _parse_table_definition(column_rows),
            )
        constraints_by_layout = defaultdict(dict)
        for mapping in self.mappings.values():
            for label in mapping.table_labels:
                if definition := definitions.get((mapping.db_name, label)):
                    columns, key_cols, constraints = definition
                    constraints_by_layout[label, columns, key_cols][
                        mapping.mapping_id
                    ] = constraints
        tables = (
            FeedTable(*layout, constraints)
            for layout, constraints in constraints_by_layout.items()
        )
        return sorted(tables, key=lambda table: table.name)

    def tables_labelled(self, *labels: str) -> list[FeedTable]:
        """Return all destination table definitions for the given labels."""
        return [table for table in self.tables if table.label in labels]

    def require_tables(self, label: str) -> list[FeedTable]:
        """Like ``tables_labelled``, but raise ``LookupError`` if none is found. For single-table jobs."""
        if tables := self.tables_labelled(label):
            return tables
        raise LookupError(f"no mapping lists a destination table {label}")

    def tables_by_key(self, label: str) -> dict[tuple[str, ...], list[FeedTable]]:
        """Group a table's definitions by primary key, skipping those without one."""
        tables = [table for table in self.require_tables(label) if table.key]
        return {
            table.key: [other for other in tables if other.key == table.key]
            for table in tables
        }

    def is_of(self, table: FeedTable) -> Column:
        """Return a predicate for routed events that belong to ``table``."""
        return expr(f"table_no = {self.tables.index(table)}")

    def mapped_catalog(self) -> DataFrame:
        """Return the source and destination catalog rows of the mapped databases."""
        return self.catalog.filter(is_in("db_name", self.databases))

    def lists_table(self) -> Column:
        """Return a predicate for catalog rows whose table is listed by a mapping of their database."""
        db_names_by_label = defaultdict(set)
        for mapping in self.mappings.values():
            for label in mapping.table_labels:
                db_names_by_label[label].add(mapping.db_name)
        return any_of(
            (table_label() == label) & is_in("db_name", db_names)
            for label, db_names in db_names_by_label.items()
        )

    def listed_columns(self) -> DataFrame:
        """Return the destination catalog, filtered to the mapped databases and listed labels."""
        is_listed = is_in("db_name", self.databases) & is_in("table_label", self.labels)
        return (
            self.catalog.filter("side = 'destination'")
            .withColumn("table_label", table_label())
            .filter(is_listed)
        )

    @cached_property
    def feeds(self) -> DataFrame:
        """One row per mapping: mapping_id, db_name, url_path and starting_cursor."""
        rows = (
            vars(mapping) | {"url_path": PATH_PREFIX + mapping_id}
            for mapping_id, mapping in self.mappings.items()
        )
        ddl = (
            "mapping_id string, db_name string, url_path string, starting_cursor string"
        )
        return create_small_df(self.spark, rows, ddl)

    @cached_property
    def routes(self) -> DataFrame:
        """One row per mapping: url_path, mapping_id, db_name and table_nos (label to index in ``tables``)."""
        rows = {
            mapping_id: vars(mapping) | {"url_path": PATH_PREFIX + mapping_id}
            for mapping_id, mapping in self.mappings.items()
        }
        for table_index, table in enumerate(self.tables):
            for mapping_id in table.constraints:
                rows[mapping_id].setdefault("table_nos", {})[table.label] = table_index
        ddl = "url_path string, mapping_id string, db_name string, table_nos map<string,int>"
        return create_small_df(self.spark, rows.values(), ddl)

    @cached_property
    def listed(self) -> DataFrame:
        """One row per mapping and listed table: mapping_id, db_name, table_label and list_position."""
        rows = (
            {
                "mapping_id": mapping.mapping_id,
                "db_name": mapping.db_name,
                "table_label": label,
                "list_position": position,
            }
            for mapping in self.mappings.values()
            for position, label in enumerate(mapping.table_labels)
        )
        return create_small_df(
            self.spark,
            rows,
            "mapping_id string, db_name string, table_label string, list_position int",
        )

    def with_feed(self, df: DataFrame, on: str, *columns: str) -> DataFrame:
        """Left-join ``columns`` from ``feeds`` on the join key ``on``; they are null where no mapping matches."""
        return self.join_per_mapping(df, self.feeds.select(on, *columns), on)

    def rows_of(self, table_df: DataFrame, mapping_ids: Collection[str]) -> DataFrame:
        """Filter a table to the databases of the given mappings and add ``mapping_id``."""
        in_databases = is_in(
            "db_name", {self.mappings[mapping_id].db_name for mapping_id in mapping_ids}
        )
        mappings_df = self.feeds.filter(is_in("mapping_id", mapping_ids)).select(
            "db_name", "mapping_id"
        )
        return self.join_per_mapping(
            table_df.filter(in_databases), mappings_df, "db_name"
        )

    def join_per_mapping(
        self, df: DataFrame, lookup_df: DataFrame, on: str = "mapping_id"
    ) -> DataFrame:
        """Left-join a lookup table that has at most one row per mapping."""
        if len(self.mappings) > BROADCAST_MAPPINGS:
            return salted_join(df, lookup_df, [on], "left")
        return df.join(broadcast(lookup_df), on, "left")

    def database_of(self, mapping_id: Column) -> Column:
        return translate(
            mapping_id,
            {mapping.mapping_id: mapping.db_name for mapping in self.mappings.values()},
        )


def _parse_table_definition(
    rows: list[Row],
) -> tuple[tuple[ColumnSpec, ...], tuple[str, ...], Constraints]:
    # Dots in identifiers can give two tables the same label. In that case, use the shortest schema name.
    schema_name = min((row.schema_name for row in rows), key=len)
    rows = sorted(
        (row for row in rows if row.schema_name == schema_name),
        key=lambda row: (row.ordinal, row.column_name),
    )
    key_rows = sorted(
        (row for row in rows if row.pk_position is not None),
        key=lambda row: row.pk_position,
    )
    columns = (
        ColumnSpec(
            row.column_name, SqlType(row.type_name, row.type_args or ""), row.not_null
        )
        for row in rows
    )
    constraints = Constraints(
        unique=tuple(row.column_name for row in rows if row.is_unique),
        references=tuple(
            (row.column_name, f"{row.ref_schema}.{row.ref_table}")
            for row in rows
            if row.ref_schema is not None and row.ref_table is not None
        ),
        generated=tuple(
            (row.column_name, row.generated_as) for row in rows if row.generated_as
        ),
    )
    return tuple(columns), tuple(row.column_name for row in key_rows), constraints
