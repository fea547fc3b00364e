"""Map database column types to Spark types, and parse and format their values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    forall,
    lit,
    regexp_replace,
    replace,
    substr,
    to_json,
    transform,
    translate,
    unhex,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NumericType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from evenkeel.functions.clock import (
    to_extended_iso_format,
    format_instant,
    parse_instant,
    parse_time_of_day,
)
from evenkeel.functions.expressions import column, let
from evenkeel.functions.text import full_match
from evenkeel.functions.variants import (
    ROOT_PATH,
    as_array,
    as_json,
    parse_document,
    restore_numbers,
)

INTEGER = r"[+-]?\d+"
PLAIN_DECIMAL = r"[+-]?\d+(?:\.\d+)?"
UUID = r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
NULL_TEXT = "NULL"

# Options for Spark's JSON functions, whose default formats would truncate timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}

_NUMBER = rf"{PLAIN_DECIMAL}(?:[eE][+-]?\d+)?|NaN|-?Infinity"
_MAX_DECIMAL_DIGITS = 38

# Database types with a dedicated Spark type. Times are stored as microseconds, unlisted types as strings.
_SPARK_TYPES = {
    "bool": BooleanType(),
    "bytea": BinaryType(),
    "date": DateType(),
    "float4": FloatType(),
    "float8": DoubleType(),
    "int2": ShortType(),
    "int4": IntegerType(),
    "int8": LongType(),
    "oid": LongType(),
    "time": LongType(),
    "timestamp": TimestampNTZType(),
    "timestamptz": TimestampType(),
}

# Accepted input formats for types where a plain cast would be too lenient.
_TYPE_PATTERNS = {
    "date": r"\d{4}-\d\d-\d\d",
    "float4": _NUMBER,
    "float8": _NUMBER,
    "int2": INTEGER,
    "int4": INTEGER,
    "int8": INTEGER,
    "numeric": _NUMBER,
    "oid": INTEGER,
}


@dataclass(frozen=True, order=True)
class SqlType:
    """A column type from a database catalog, e.g. ``SqlType("numeric", "12,2")`` or ``SqlType("text[]")``."""

    name: str
    args: str = ""

    @classmethod
    def parse(cls, text: str) -> "SqlType":
        """Parse a type written as ``name`` or ``name(args)``."""
        name, _, args = text.partition("(")
        return cls(name.strip(), args.strip().removesuffix(")"))

    def __str__(self) -> str:
        return f"{self.name}({self.args})" if self.args else self.name

    @property
    def element(self) -> "SqlType | None":
        """The element type of an array type, or None for other types."""
        return SqlType(self.name[:-2], self.args) if self.name.endswith("[]") else None

    @property
    def is_json(self) -> bool:
        return self.name in ("json", "jsonb")

    @property
    def is_integer(self) -> bool:
        return _TYPE_PATTERNS.get(self.name) == INTEGER

    @property
    def spark_type(self) -> DataType:
        """The corresponding Spark type. Numerics too wide for a decimal stay strings to preserve precision."""
        if self.element:
            return ArrayType(self.element.spark_type)
        precision, _, scale = self.args.replace(" ", "").partition(",")
        has_precision = (
            self.name == "numeric" and precision.isdigit() and (scale or "0").isdigit()
        )
        if has_precision and int(scale or 0) <= int(precision) <= _MAX_DECIMAL_DIGITS:
            return DecimalType(int(precision), int(scale or 0))
        return _SPARK_TYPES.get(self.name, StringType())

    def read(self, text: Column) -> Column:
        """Parse a string as this type, returning null if it is invalid."""
        if self.element:
            return self._read_array(text)
        if self.name == "timestamptz":
            return parse_instant(text)
        if self.name == "uuid":
            return when(full_match(text, f"(?i){UUID}"), _lower_hex(text))
        if self.name == "bytea":
            return when(
                full_match(text, r"\\x(?:[0-9a-fA-F]{2})*+"),
                unhex(substr(text, lit(3))),
            )
        if self.name == "time":
            return parse_time_of_day(text)
        if self.name == "timestamp":
            return when(
                parse_instant(text).isNotNull(),
                to_extended_iso_format(text).try_cast(self.spark_type),
            )
        value = text.try_cast(self.spark_type)
        return (
            when(full_match(text, _TYPE_PATTERNS[self.name]), value)
            if self.name in _TYPE_PATTERNS
            else value
        )

    def _read_array(self, text: Column) -> Column:
        def extract_elements(document: Column) -> Column:
            if self.element.is_json:
                return transform(as_array(document, path=ROOT_PATH), as_json)
            return transform(as_array(document, "string", ROOT_PATH), restore_numbers)

        def parse_elements(elements: Column) -> Column:
            all_valid = forall(
                elements,
                lambda item: item.isNull() | self.element.read(item).isNotNull(),
            )
            return when(all_valid, transform(elements, self.element.read))

        return let(let(parse_document(text), extract_elements), parse_elements)


def value_text(value: Column, data_type: DataType) -> Column:
    """Format a value as a string for reports, preserving nulls."""
    if isinstance(data_type, TimestampType):
        return format_instant(value)
    if isinstance(data_type, BinaryType):
        return concat(lit("\\x"), _lower_hex(F.hex(value)))
    if isinstance(data_type, ArrayType) and not isinstance(
        data_type.elementType, NumericType
    ):
        return to_json(
            transform(value, lambda item: value_text(item, data_type.elementType))
        )
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return to_json(value, LOSSLESS_JSON_OPTIONS)
    return value.cast("string")


def key_text(df: DataFrame, key_columns: Sequence[str]) -> Column:
    """Format a row's key values as a comma-separated string, in key column order."""
    return serialize_key(
        array(
            *(
                value_text(column(name), df.schema[name].dataType)
                for name in key_columns
            )
        )
    )


def serialize_key(values: Column) -> Column:
    """Join an array of key values into a comma-separated string."""
    return array_join(values, ",", NULL_TEXT)


def sql_literal(value: Column, data_type: DataType) -> Column:
    """Format a value as a standard SQL literal."""
    if isinstance(data_type, (IntegralType, DecimalType, BooleanType)):
        return coalesce(value.cast("string"), lit(NULL_TEXT))
    if isinstance(data_type, ArrayType):
        elements = transform(
            value,
            lambda item: _quote_array_element(value_text(item, data_type.elementType)),
        )
        text = concat(lit("{"), array_join(elements, ",", NULL_TEXT), lit("}"))
    else:
        text = value_text(value, data_type)
    quote = lit("'")
    return coalesce(
        concat(quote, replace(text, quote, lit("''")), quote), lit(NULL_TEXT)
    )


def sql_name(*parts: str) -> str:
    """Build a quoted SQL identifier, qualified if several parts are given."""
    return ".".join('"' + part.replace('"', '""') + '"' for part in parts)


def _quote_array_element(element: Column) -> Column:
    return concat(lit('"'), regexp_replace(element, r'["\\]', r"\\$0"), lit('"'))


def _lower_hex(text: Column) -> Column:
    return translate(text, "ABCDEF", "abcdef")
