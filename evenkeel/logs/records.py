"""Parse JSON records from log lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, forall, transform, when

from evenkeel.functions import variants
from evenkeel.functions.clock import parse_instant
from evenkeel.functions.expressions import any_of, let
from evenkeel.functions.text import trim
from evenkeel.functions.variants import ROOT_PATH, as_array, as_integer, as_string
from evenkeel.operators.frames import repartition_small_scan, with_columns_no_pushdown

LINE_KEY = ("run_id", "line_no")

# Requesting "has_x" returns whether the record has a field named x, regardless of its value.
_PRESENCE_PREFIX = "has_"


def read_records(
    logs_df: DataFrame,
    field_names: tuple[str, ...],
    predicate: Column,
    clues: tuple[str, ...],
) -> DataFrame:
    """Return the distinct records matching ``predicate``, with their line key, db_name and requested fields.

    A record is a line holding a single JSON object; other lines are skipped. Fields that are missing or
    have the wrong type are null. ``clues`` are prefilter keywords that avoid parsing most lines, so every
    matching record must contain one. Deduplication runs last, so only the extracted fields are shuffled.
    """
    variants.allow_duplicate_json_keys(logs_df.sparkSession)
    text = col("line_text")
    candidates_df = repartition_small_scan(
        logs_df.filter(
            any_of(variants.may_contain_word(text, keyword) for keyword in clues)
        ),
        *LINE_KEY
    )
    json_keys = {name: name.removeprefix(_PRESENCE_PREFIX) for name in field_names}
    document = variants.parse_document(trim(text), keep_spellings=False)
    fields = variants.as_fields(
        document, *dict.fromkeys(json_keys.values()), path=ROOT_PATH
    )
    parsed_cols = {
        name: _parse_field(name, col("fields")[json_key])
        for name, json_key in json_keys.items()
    }
    records_df = with_columns_no_pushdown(
        candidates_df.withColumn("fields", fields), **parsed_cols
    ).filter(predicate)
    return records_df.select(*LINE_KEY, "db_name", *field_names).distinct()


def _parse_field(name: str, value: Column) -> Column:
    if name.startswith(_PRESENCE_PREFIX):
        return value.isNotNull()
    if name == "time":
        return parse_instant(as_string(value))
    if name == "primary_key":
        key_parts = transform(as_array(value), as_string)
        return let(
            key_parts,
            lambda parts: when(forall(parts, lambda part: part.isNotNull()), parts),
        )
    return (
        as_integer(value)
        if name.startswith(("num_", "duration_"))
        else as_string(value)
    )
