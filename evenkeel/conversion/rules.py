"""User-defined rules that override the default target column types."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from evenkeel.functions.text import table_label
from evenkeel.functions.values import SqlType
from evenkeel.plans.copies import SOURCE

ANY_COLUMN = "*"

_RULE_FIELDS = ("table", "column", "source_type", "target_type")


@dataclass(frozen=True)
class TypeRule:
    """A rule that converts ``column`` of ``table`` to ``target_type`` if its type is ``source_type``."""

    table: str
    column: str
    source_type: str
    target_type: SqlType


def parse_rules(json_text: str) -> list[TypeRule]:
    """Parse a JSON list of rules, rejecting incomplete rules and duplicates for the same column and source type."""
    rules = {}
    for rule_number, entry in enumerate(json.loads(json_text), start=1):
        field_values = [
            entry.get(name) if isinstance(entry, dict) else None
            for name in _RULE_FIELDS
        ]
        for name, value in zip(_RULE_FIELDS, field_values):
            if not isinstance(value, str) or not value.strip():
                raise ValueError(f"rule {rule_number} has no {name}")
        *rule_key, target_type = field_values
        if tuple(rule_key) in rules:
            raise ValueError(
                f"rule {rule_number} repeats an earlier rule for {' '.join(rule_key)}"
            )
        rules[tuple(rule_key)] = TypeRule(*rule_key, SqlType.parse(target_type))
    return list(rules.values())


def resolve_target_types(
    rules: Sequence[TypeRule], label: str, source_types: Mapping[str, str]
) -> dict[str, SqlType]:
    """Return the target type of each column that matches a rule. ``*`` applies to columns with no explicit rule."""
    overrides = {
        (rule.column, rule.source_type): rule.target_type
        for rule in rules
        if rule.table == label
    }
    explicit_columns = {name for name, _ in overrides}
    rule_keys = {
        name: (name if name in explicit_columns else ANY_COLUMN, type_name)
        for name, type_name in source_types.items()
    }
    return {
        name: overrides[rule_key]
        for name, rule_key in rule_keys.items()
        if rule_key in overrides
    }


def get_source_types(catalog: DataFrame, db_name: str, label: str) -> dict[str, str]:
    """Return a mapping of column name to type name for one source table."""
    table_filter = (
        (col("db_name") == db_name) & (col("side") == SOURCE) & (table_label() == label)
    )
    return dict(
        catalog.filter(table_filter).select("column_name", "type_name").collect()
    )
