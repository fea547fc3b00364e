"""Parse, format and convert clock values (watermarks, cursors, commit times) and ISO 8601 timestamps.

A clock value is nanoseconds since the Unix epoch, optionally followed by a dot and a logical counter. It is
serialized as a string but stored as an exact decimal, because ``9.0`` sorts after ``10.0`` lexicographically.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    floor,
    format_string,
    lit,
    lpad,
    overlay,
    pmod,
    regexp_replace,
    replace,
    substring,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    translate,
    unix_micros,
    when,
    zeroifnull,
)

from evenkeel.functions.expressions import let
from evenkeel.functions.text import full_match, trim

CLOCK_TYPE = "decimal(29,10)"

_MINUTE_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECOND_PATTERN = r":\d\d(?:\.\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_BASIC_MINUTE_PATTERN = r"(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)"

# Substring (start, length) of the hours, minutes and seconds in a time-of-day string.
_TIME_PARTS = ((1, 2), (4, 2), (7, 9))
_MICROS_PER_DAY = 86_400_000_000

# Decimal multiplication is exact and avoids division, which Spark computes to 39 places.
_MILLIS_PER_NANO = Decimal("0.000001")


def parse_clock(text: Column) -> Column:
    """Parse a string as a clock value; return null if it is invalid."""
    trimmed = trim(text)
    return when(
        full_match(trimmed, r"\d{1,19}(?:\.\d{1,10})?"), trimmed.try_cast(CLOCK_TYPE)
    )


def format_clock(clock: Column) -> Column:
    """Format a clock value with ten decimal places, never in scientific notation."""
    below_one = overlay((clock + 1).cast("string"), lit("0"), 1)
    return when(clock < 1, below_one).otherwise(clock.cast("string"))


def timestamp_to_clock(instant: Column) -> Column:
    """Convert a timestamp to a clock value."""
    return unix_micros(instant).cast("decimal(19,0)") * lit(1000).cast("decimal(4,0)")


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds elapsed between two clock values, rounded down."""
    return floor(floor(end - start) * lit(_MILLIS_PER_NANO)).cast("bigint")


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 calendar date and time as a timestamp; return null if it is invalid.

    Accepts the extended and basic formats, with a dot or a comma before fractional seconds.
    Values without an offset are interpreted as UTC.
    """

    def add_default_seconds_and_offset(extended: Column) -> Column:
        with_seconds = regexp_replace(extended, f"^({_MINUTE_PATTERN})(?!:)", "$1:00")
        in_utc = when(
            full_match(extended, f"{_MINUTE_PATTERN}(?:{_SECOND_PATTERN})?"),
            concat(with_seconds, lit("Z")),
        )
        return when(
            full_match(
                extended, f"{_MINUTE_PATTERN}(?:{_SECOND_PATTERN})?{_OFFSET_PATTERN}"
            ),
            with_seconds,
        ).otherwise(in_utc)

    is_complete = full_match(text, _MINUTE_PATTERN + _SECOND_PATTERN + _OFFSET_PATTERN)
    return (
        when(is_complete, text)
        .otherwise(let(to_extended_iso_format(text), add_default_seconds_and_offset))
        .try_cast("timestamp")
    )


def to_extended_iso_format(text: Column) -> Column:
    """Normalize an ISO 8601 date and time to use the hyphens, colons and decimal point that Spark's casts require."""
    with_seconds = regexp_replace(
        text, rf"^{_BASIC_MINUTE_PATTERN}(\d\d)", "$1-$2-$3T$4:$5:$6"
    )
    return translate(
        regexp_replace(
            with_seconds, f"^{_BASIC_MINUTE_PATTERN}(?!:)", "$1-$2-$3T$4:$5"
        ),
        ",",
        ".",
    )


def parse_time_of_day(text: Column) -> Column:
    """Parse a time from ``00:00`` to ``24:00:00`` as microseconds since midnight; return null if it is invalid."""
    hours, minutes, seconds = (
        substring(text, start, length).try_cast("decimal(8,6)")
        for start, length in _TIME_PARTS
    )
    micros = ((hours * 3600 + minutes * 60 + zeroifnull(seconds)) * 1_000_000).cast(
        "bigint"
    )
    return when(
        full_match(text, r"\d\d:[0-5]\d(?::[0-5]\d(?:\.\d+)?)?")
        & (micros <= _MICROS_PER_DAY),
        micros,
    )


def format_time_of_day(micros: Column) -> Column:
    """Format microseconds since midnight as a time, e.g. ``04:05:06.000000``."""
    seconds = floor(micros / 1_000_000)
    parts = (
        floor(seconds / 3600),
        floor(seconds / 60) % 60,
        seconds % 60,
        micros % 1_000_000,
    )
    return when(micros.isNotNull(), format_string("%02d:%02d:%02d.%06d", *parts))


def utc_wall_time(instant: Column) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    return timestamp_add("MICROSECOND", unix_micros(instant), _epoch_timestamp_ntz())


def from_utc_wall_time(wall_time: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to a timestamp, interpreting it as UTC."""
    return timestamp_seconds((wall_time - _epoch_timestamp_ntz()).cast("decimal(19,6)"))


def format_instant(instant: Column) -> Column:
    """An instant written like ``2026-05-11T04:05:06.000000Z``."""
    seconds = substring_index(utc_wall_time(instant).cast("string"), ".", 1)
    micros = lpad(pmod(unix_micros(instant), lit(1_000_000)).cast("string"), 6, "0")
    return concat(replace(seconds, lit(" "), lit("T")), lit("."), micros, lit("Z"))


def _epoch_timestamp_ntz() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
