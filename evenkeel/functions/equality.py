"""Semantic equality checks between source and destination values of different types."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    forall,
    get,
    length,
    lit,
    ltrim,
    overlay,
    printf,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    to_json,
    transform,
    try_parse_json,
    when,
    zip_with,
)

from evenkeel.functions.clock import from_utc_wall_time, utc_wall_time
from evenkeel.functions.expressions import is_true, let
from evenkeel.functions.text import full_match
from evenkeel.functions.values import PLAIN_DECIMAL
from evenkeel.functions.variants import JSON_STRING, parse_document

_JSON_TOKEN = rf'{JSON_STRING}|-?\d[\d.eE+-]*+|[^"\d-]++'
_NUMBER_PARTS = r"^[+-]?(\d+)\.?(\d*)[eE]?([+-]?\d*)"
_INEXACT_NUMBER = r"\d(?:[eE][+-]?\d++(?:[\s,\]}]|$)|[\d.]{37})"
_BIT_TYPES = {"bit", "varbit"}
_JSON_TYPES = {"json", "jsonb"}


def _identity(value: Column) -> Column:
    return value


def _null_safe_equal(source: Column, destination: Column) -> Column:
    return source.eqNullSafe(destination)


@dataclass(frozen=True)
class Comparison:
    """Rules for comparing and repairing one column. All comparisons are null-safe.

    ``same`` never returns null. ``convert`` converts a source value to the destination's type.
    A comparison that is not ``conclusive`` can only distinguish null from non-null values.
    """

    same: Callable[[Column, Column], Column] = _null_safe_equal
    convert: Callable[[Column], Column] = _identity
    conclusive: bool = True


EXACT = Comparison()


def get_comparison(source_type: str, destination_type: str) -> Comparison:
    """Return the comparison for two comparable catalog types, such as ``int2`` and ``bool``."""
    type_pair = (source_type, destination_type)
    if source_type.endswith("[]") and destination_type.endswith("[]"):
        return _build_array_comparison(
            get_comparison(source_type[:-2], destination_type[:-2])
        )
    if _JSON_TYPES.intersection(type_pair):
        return Comparison(same_json)
    if type_pair == ("numeric", "numeric"):
        return Comparison(_decimals_equal)
    if (source_type in _BIT_TYPES) != (destination_type in _BIT_TYPES):
        return Comparison(
            lambda left, right: left.isNull() == right.isNull(), conclusive=False
        )
    if type_pair == ("int2", "bool"):
        return Comparison(
            lambda left, right: left.eqNullSafe(right.cast("int")),
            lambda value: value != 0,
        )
    if type_pair == ("float8", "float4"):
        return Comparison(lambda left, right: left.eqNullSafe(widen_float(right)))
    convert = {
        ("bool", "int2"): lambda value: value.cast("smallint"),
        ("float4", "float8"): widen_float,
        ("timestamp", "timestamptz"): from_utc_wall_time,
        ("timestamptz", "timestamp"): utc_wall_time,
    }.get(type_pair)
    return (
        Comparison(lambda left, right: convert(left).eqNullSafe(right), convert)
        if convert
        else EXACT
    )


def widen_float(value: Column) -> Column:
    """Convert a float to the double nearest its shortest decimal representation, so that 0.1 stays 0.1.

    When Java 17 formats a float in scientific notation, it may emit extra digits or a last digit that is
    not the nearest. For those values, try every precision and use the shortest that round-trips.
    """
    formatted = value.cast("string")
    formats = lit([f"%.{precision}e" for precision in range(9)])
    candidates = transform(formats, lambda fmt: printf(fmt, value.cast("double")))
    shortest = get(
        F.filter(candidates, lambda text: text.try_cast("float") == value), 0
    )
    return (
        when(formatted.contains("E"), shortest).otherwise(formatted).try_cast("double")
    )


def canonical_decimal(value: Column) -> Column:
    """Normalize a plain decimal string so that equal numbers share one form; return null for other strings."""
    text = value.cast("string")
    with_decimal_point = when(text.contains("."), rtrim(text, lit("0"))).otherwise(
        concat(text, lit("."))
    )
    return when(
        full_match(text, PLAIN_DECIMAL),
        regexp_replace(with_decimal_point, r"^(?:\+|-(?=0*\.$)|(-))?0*", "$1"),
    )


def same_json(left: Column, right: Column) -> Column:
    """Check whether two strings are equal or represent the same JSON value.

    Spark sorts object keys, unescapes strings and preserves numbers exactly unless they have an exponent
    or too many digits. Only strings that may contain such a number take the slow path.
    """
    may_lose_precision = left.rlike(_INEXACT_NUMBER) | right.rlike(_INEXACT_NUMBER)
    normalized = [
        to_json(parse_document(text, keep_spellings=False)) for text in (left, right)
    ]
    same_value = when(
        may_lose_precision, _tag_json_values(left) == _tag_json_values(right)
    ).otherwise(normalized[0] == normalized[1])
    return left.eqNullSafe(right) | is_true(same_value)


def _tag_json_values(text: Column) -> Column:
    """Normalize JSON, encoding numbers as tagged strings before parsing. Strings get another tag to avoid collisions."""

    def tag_token(token: Column) -> Column:
        return (
            when(token.startswith('"'), overlay(token, lit('"s'), 1, 1))
            .when(
                token.rlike(r"^-?\d"),
                concat(lit('"n'), _canonical_number(token), lit('"')),
            )
            .otherwise(token)
        )

    tagged_json = array_join(
        transform(regexp_extract_all(text, lit(_JSON_TOKEN), 0), tag_token), ""
    )
    return when(
        parse_document(text, keep_spellings=False).isNotNull(),
        to_json(try_parse_json(tagged_json)),
    )


def _canonical_number(text: Column) -> Column:
    """Normalize a number to its sign, significant digits and the base-10 exponent of the last digit."""
    integer_part, fraction, exponent = (
        regexp_extract(text, _NUMBER_PARTS, group) for group in (1, 2, 3)
    )

    def format_canonical(digits: Column) -> Column:
        parsed_exponent = when(exponent == "", lit(0)).otherwise(
            exponent.try_cast("decimal(36,0)")
        )
        adjusted_exponent = coalesce(
            (parsed_exponent + length(integer_part) - length(digits)).cast("string"),
            text,
        )
        sign = when(text.startswith("-"), "-").otherwise("")
        return when(digits == "", "0").otherwise(
            concat(sign, ltrim(digits, lit("0")), lit("e"), adjusted_exponent)
        )

    return let(rtrim(concat(integer_part, fraction), lit("0")), format_canonical)


def _decimals_equal(left: Column, right: Column) -> Column:
    same_text = left.cast("string").eqNullSafe(right.cast("string"))
    return same_text | is_true(canonical_decimal(left) == canonical_decimal(right))


def _build_array_comparison(element_comparison: Comparison) -> Comparison:
    if element_comparison is EXACT:
        return EXACT

    def arrays_equal(left: Column, right: Column) -> Column:
        elements_equal = forall(
            zip_with(left, right, element_comparison.same), _identity
        )
        return (left.isNull() & right.isNull()) | is_true(
            (size(left) == size(right)) & elements_equal
        )

    return Comparison(
        arrays_equal,
        lambda values: transform(values, element_comparison.convert),
        element_comparison.conclusive,
    )
