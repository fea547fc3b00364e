"""Replicated tables and the rules for comparing their source and destination copies."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
)

from evenkeel.functions.equality import EXACT, Comparison, get_comparison
from evenkeel.functions.text import table_label
from evenkeel.operators.diff import diff_rows
from evenkeel.operators.keyed import lookup_by_keys
from evenkeel.operators.lookup import Lookup
from evenkeel.session import materialize

SOURCE = "source"
DESTINATION = "destination"
SIDES = (SOURCE, DESTINATION)

# Upper bound on the size of a hash table entry holding a database name and a number.
BYTES_PER_DATABASE = 200


@dataclass(frozen=True)
class CopiedTable:
    """A replicated table. ``read(side)`` returns that side's rows for all databases, identified by ``db_name``.

    ``key`` is the primary key within one database. ``types`` maps each column to compare to its source
    and destination catalog types; if omitted, all columns are compared exactly.
    ``generated`` maps the destination's generated columns to their expressions. Unless ``key_is_enforced``
    is set, verification validates the key first, since duplicate keys would cause join fan-out.

    ``databases`` lists the databases with this definition, if not all have it. ``ignored`` columns are not compared.
    ``read_again(side, attempt, keys_df)`` is used for rechecks when calling ``read`` again is not sufficient.
    """

    label: str
    key: Sequence[str]
    read: Callable[[str], DataFrame]
    types: Mapping[str, tuple[str, str]] | None = None
    generated: Mapping[str, str] = field(default_factory=dict)
    key_is_enforced: bool = True
    databases: Lookup | None = None
    ignored: Collection[str] = ()
    read_again: Callable[[str, int, DataFrame], DataFrame] | None = None

    @classmethod
    def from_catalog(
        cls, catalog_df: DataFrame, label: str, read: Callable[[str], DataFrame]
    ) -> list["CopiedTable"]:
        """Build one table per distinct definition of ``label``, so each database is compared using its own schema."""
        column_metadata = struct(
            "side", "pk_position", "column_name", "type_name", "generated_as"
        )
        definitions = catalog_df.filter(table_label() == label).groupBy("db_name")
        definitions = definitions.agg(
            sort_array(collect_list(column_metadata)).alias("columns")
        )
        definitions = materialize(
            definitions.withColumn("digest", sha2(to_json("columns"), 256)),
            "definitions",
        )
        tables = []
        for digest, columns, num_databases in sorted(
            definitions.groupBy("digest", "columns").count().collect()
        ):
            source_cols, destination_cols = (
                {row.column_name: row for row in columns if row.side == side}
                for side in SIDES
            )
            key_cols = [
                name for name, row in source_cols.items() if row.pk_position is not None
            ]
            common_cols = sorted(
                source_cols.keys() & destination_cols.keys() - set(key_cols)
            )
            types = {
                name: (source_cols[name].type_name, destination_cols[name].type_name)
                for name in common_cols
            }
            generated_exprs = {
                name: row.generated_as
                for name, row in destination_cols.items()
                if row.generated_as
            }
            db_names_df = definitions.filter(col("digest") == digest).select("db_name")
            table = cls(
                label,
                key_cols,
                read,
                types,
                generated_exprs,
                False,
                Lookup(db_names_df, num_databases * BYTES_PER_DATABASE),
            )
            tables.append(
                replace(
                    table,
                    read=lambda side, table=table: table.in_own_databases(read(side)),
                )
            )
        return tables

    def in_own_databases(self, df: DataFrame) -> DataFrame:
        return self.databases.join_to(df, ["db_name"]) if self.databases else df

    def present_rows(self, side: str, attempt: int, keys_df: DataFrame) -> DataFrame:
        """Re-read the current rows for the given keys on a recheck attempt."""
        return (
            self.read_again(side, attempt, keys_df)
            if self.read_again
            else lookup_by_keys(self.read(side), keys_df)
        )

    def without_generated(self) -> "CopiedTable":
        return replace(self, ignored=self.generated.keys())

    @property
    def row_key(self) -> list[str]:
        """The columns that identify a row across databases. ``db_name`` is last so that sorts rarely compare it."""
        return [*self.key, "db_name"]

    def name_columns(self) -> dict[str, Column]:
        return dict(
            zip(("schema_name", "table_name"), map(lit, self.label.split(".", 1)))
        )

    def with_destination(self, destination_df: DataFrame) -> "CopiedTable":
        """Return a copy of this table that reads its destination rows from ``destination_df``."""
        return replace(
            self,
            read=lambda side: (
                self.in_own_databases(destination_df)
                if side == DESTINATION
                else self.read(side)
            ),
        )

    def comparisons(self, with_generated: bool = True) -> dict[str, Comparison]:
        """Return the comparison rule for each compared non-key column."""
        if self.types is None:
            rules = {
                name: EXACT
                for name in self.read(SOURCE).columns
                if name not in self.row_key
            }
        else:
            rules = {
                name: get_comparison(*type_pair)
                for name, type_pair in self.types.items()
            }
        excluded_cols = {*self.ignored, *(() if with_generated else self.generated)}
        return {name: rule for name, rule in rules.items() if name not in excluded_cols}

    def pairs(self, with_generated: bool = True) -> DataFrame:
        """Pair source and destination rows by key for comparison."""
        return diff_rows(
            *map(self.read, SIDES), self.row_key, self.comparisons(with_generated)
        )
