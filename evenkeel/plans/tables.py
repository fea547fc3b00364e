"""Destination table definitions and the typed layout shared by all their change events."""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Collection, Hashable
from dataclasses import dataclass
from functools import cached_property
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructField

from evenkeel.functions.expressions import is_in, quoted
from evenkeel.functions.values import SqlType

Rule = TypeVar("Rule", bound=Hashable)


@dataclass(frozen=True)
class ColumnSpec:
    """The name, type and nullability of a destination column, as retained in its shadow table."""

    name: str
    type: SqlType
    not_null: bool

    @property
    def field(self) -> StructField:
        return StructField(self.name, self.type.spark_type, not self.not_null)


@dataclass(frozen=True)
class Constraints:
    """Constraints enforced only by the destination: unique columns, foreign keys and generated columns.

    ``references`` holds (column, parent table label) pairs; ``generated`` holds (column, expression) pairs.
    """

    unique: tuple[str, ...]
    references: tuple[tuple[str, str], ...]
    generated: tuple[tuple[str, str], ...]


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``column`` of the ``child`` table to the single-column key of ``parent``."""

    child: str
    column: str
    parent: str
    on_delete: str = "no_action"


@dataclass(frozen=True)
class Cell:
    """The location of one column's value in a decoded change event.

    A feed contains events for many tables, but a DataFrame has a single schema. Each event therefore has
    a ``cells`` struct with one typed array per column type. All tables are decoded in one pass, and the
    query plan is the same regardless of the number of tables.
    """

    type: SqlType
    index: int

    def sql(self, cells_col: str = "cells") -> str:
        return f"get({cells_col}.{quoted(cells_field(self.type))}, {self.index})"

    def value(self, cells_col: str = "cells") -> Column:
        return expr(self.sql(cells_col))


def cells_field(sql_type: SqlType) -> str:
    """Return the name of the ``cells`` field that holds values of the given type."""
    return (
        "".join(char if char.isalnum() else f"_{ord(char):x}" for char in str(sql_type))
        + "_cells"
    )


@dataclass(frozen=True, eq=False)
class FeedTable:
    """A listed table, shared by all mappings whose destinations define it with the same columns and key.

    Their rows are stored and processed together, so the number of Spark jobs scales with the number of
    distinct tables rather than the number of databases. ``constraints`` has one entry per mapping.
    """

    label: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...]
    constraints: dict[str, Constraints]

    @cached_property
    def name(self) -> str:
        """The table label, suffixed with a fingerprint of the columns and primary key."""
        layout = [(spec.name, str(spec.type), spec.not_null) for spec in self.columns]
        return f"{self.label}-{hashlib.sha256(repr((layout, self.key)).encode()).hexdigest()[:12]}"

    @property
    def column_names(self) -> list[str]:
        return [spec.name for spec in self.columns]

    @cached_property
    def columns_by_type(self) -> dict[SqlType, list[ColumnSpec]]:
        """The columns grouped by type, in cell order. Key columns come first because deletes contain only the key."""
        by_type = defaultdict(list)
        for spec in sorted(self.columns, key=lambda spec: spec.name not in self.key):
            by_type[spec.type].append(spec)
        return dict(by_type)

    @cached_property
    def cells(self) -> dict[str, Cell]:
        """The cell of each column, in column order."""
        return {
            spec.name: Cell(spec.type, self.columns_by_type[spec.type].index(spec))
            for spec in self.columns
        }

    @property
    def generated_columns(self) -> list[str]:
        """The columns that are generated in at least one destination."""
        return list(self.mappings_by(lambda constraints: dict(constraints.generated)))

    def mappings_by(
        self, get_rules: Callable[[Constraints], Collection[Rule]]
    ) -> dict[Rule, list[str]]:
        """Group mapping IDs by each rule that ``get_rules`` extracts from their constraints."""
        mapping_ids_by_rule = defaultdict(list)
        for mapping_id, constraints in self.constraints.items():
            for rule in get_rules(constraints):
                mapping_ids_by_rule[rule].append(mapping_id)
        return dict(mapping_ids_by_rule)

    def among(self, mapping_ids: Collection[str]) -> Column:
        """Return a predicate for rows of this table that belong to one of the given mappings."""
        return (
            lit(True)
            if self.constraints.keys() <= set(mapping_ids)
            else is_in("mapping_id", mapping_ids)
        )

    def is_generated(self, column_name: str) -> Column:
        """Return a predicate for rows whose mapping's destination defines the column as generated."""
        return self.among(
            self.mappings_by(lambda constraints: dict(constraints.generated)).get(
                column_name, []
            )
        )
