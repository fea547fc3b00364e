"""Small helpers for composing column expressions."""

import json
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    expr,
    from_json,
    lit,
    struct,
    when,
)


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier, treating dots and backticks as literal characters.

    Expressions repeated for every column of a table are built as SQL strings, because each ``Column``
    operation is a round trip to the JVM and streaming jobs rebuild their plans for every batch.
    """
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return expr(quoted(name))


def text_literal(text: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def is_in(name: str, values: Iterable[str]) -> Column:
    """Build an ``IN`` predicate for a column and any number of strings; false if there are none."""
    in_list = ", ".join(map(text_literal, sorted(values)))
    return expr(f"{quoted(name)} IN ({in_list})" if in_list else "false")


def named_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def literal(value: object, ddl: str) -> Column:
    """Convert a nested Python value to a single constant of the given type."""
    return from_json(lit(json.dumps(value)), ddl)


def translate(value: Column, replacements: Mapping[str, str]) -> Column:
    """Look up a string in a small dictionary; return null if it is not found."""
    return literal(dict(replacements), "map<string,string>")[value]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it.

    Spark does not eliminate common subexpressions inside lambdas or across ``when`` branches. This uses
    ``aggregate`` over an empty array, because ``transform`` would deep-copy the result of ``body``.
    """
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def first_match(*rules: tuple[Column, object]) -> Column:
    """Return the result of the first matching ``(condition, result)`` rule, or null if none matches."""
    if not rules:
        return lit(None)
    return reduce(lambda acc, rule: acc.when(*rule), rules[1:], when(*rules[0]))


def all_matches(*rules: tuple[Column, object]) -> Column:
    """Return the results of all matching ``(condition, result)`` rules as an array, in rule order."""
    empty_array = expr("CAST(array() AS ARRAY<STRING>)")
    return concat(
        empty_array,
        *(
            when(condition, array(lit(result))).otherwise(empty_array)
            for condition, result in rules
        ),
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(or_, conditions, lit(False))


def in_range(value: Column, start: object, end: object) -> Column:
    """Check whether a value is in the half-open range ``[start, end)``. A bound of None is unbounded."""
    return (lit(True) if start is None else value >= start) & (
        lit(True) if end is None else value < end
    )


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))
