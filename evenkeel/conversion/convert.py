"""Convert table columns to target types and measure the resulting data loss."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    length,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from evenkeel.functions.clock import from_utc_wall_time, utc_wall_time
from evenkeel.functions.equality import canonical_decimal
from evenkeel.functions.expressions import column, first_match, named_struct
from evenkeel.functions.text import full_match
from evenkeel.functions.values import PLAIN_DECIMAL, SqlType, value_text

CONVERSION_OUTCOMES = ("null", "lost", "changed", "kept")

_TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
_MICROSECOND_DIGITS = 6


def convert_value(value: Column, source_type: DataType, target_type: SqlType) -> Column:
    """Convert a value to the target type, returning null if it is malformed, non-finite, too long or out of range.

    Decimals round half away from zero. Timestamps round half up, toward the later time.
    """
    is_string = isinstance(source_type, StringType)
    if isinstance(target_type.spark_type, _TIMESTAMP_TYPES):
        timestamp = (
            target_type.read(value)
            if is_string
            else _cast(value, source_type, target_type.spark_type)
        )
        return _round_time(timestamp, target_type)
    if target_type.name in ("varchar", "bpchar") and target_type.args:
        text = value_text(value, source_type)
        return when(length(text) <= int(target_type.args), text)
    if is_string and isinstance(target_type.spark_type, DecimalType):
        return when(
            full_match(value, PLAIN_DECIMAL), value.try_cast(target_type.spark_type)
        )
    return (
        target_type.read(value)
        if is_string
        else _cast(value, source_type, target_type.spark_type)
    )


def convert_table(df: DataFrame, target_types: Mapping[str, SqlType]) -> DataFrame:
    """Convert the columns in ``target_types``, keeping all rows and leaving other columns unchanged."""
    return df.withColumns(
        {
            name: _convert_column(df, name, target_type)
            for name, target_type in target_types.items()
        }
    )


def count_conversion_losses(
    df: DataFrame, target_types: Mapping[str, SqlType], key_column: str
) -> DataFrame:
    """Count each of the ``CONVERSION_OUTCOMES`` per converted column and find the smallest key with a lost value.

    All columns are counted in a single scan and aggregation.
    """
    if not target_types:
        raise ValueError("no column is converted")
    outcomes = df.select(
        column(key_column).alias("_key"),
        *(
            _classify_conversion(df, name, target_type).alias(name)
            for name, target_type in target_types.items()
        ),
    )
    column_stats = (
        named_struct(
            column_name=lit(name),
            **{
                f"{outcome}_values": count_if(column(name) == outcome)
                for outcome in CONVERSION_OUTCOMES
            },
            first_lost_id=F.min(when(column(name) == "lost", col("_key"))),
        )
        for name in target_types
    )
    return outcomes.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def _convert_column(df: DataFrame, name: str, target_type: SqlType) -> Column:
    return convert_value(column(name), df.schema[name].dataType, target_type)


def _classify_conversion(df: DataFrame, name: str, target_type: SqlType) -> Column:
    """Return each value's conversion outcome. It is ``kept`` if it round-trips, ignoring trailing decimal zeros."""
    original = column(name)
    source_type = df.schema[name].dataType
    converted = _convert_column(df, name, target_type)
    round_tripped = _cast(converted, target_type.spark_type, source_type)
    is_lossless = round_tripped == original
    if isinstance(source_type, StringType) and isinstance(
        target_type.spark_type, DecimalType
    ):
        is_lossless |= canonical_decimal(round_tripped) == canonical_decimal(original)
    return first_match(
        (original.isNull(), "null"), (converted.isNull(), "lost"), (is_lossless, "kept")
    ).otherwise("changed")


def _cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a value independently of the session time zone, treating wall-clock times as UTC."""
    if isinstance(target_type, StringType):
        return value_text(value, source_type)
    if isinstance(source_type, TimestampType):
        value = utc_wall_time(value)
    if isinstance(target_type, TimestampType):
        return from_utc_wall_time(value.try_cast(TimestampNTZType()))
    return value.try_cast(target_type)


def _round_time(timestamp: Column, target_type: SqlType) -> Column:
    unit_micros = 10 ** max(
        0, _MICROSECOND_DIGITS - int(target_type.args or _MICROSECOND_DIGITS)
    )
    shifted_micros = (
        unix_micros(_cast(timestamp, target_type.spark_type, TimestampType()))
        + unit_micros // 2
    )
    return _cast(
        timestamp_micros(shifted_micros - pmod(shifted_micros, lit(unit_micros))),
        TimestampType(),
        target_type.spark_type,
    )
