"""Parse request bodies into watermark messages, row batches and their events.

A body is ``{"resolved": "<watermark>"}`` or ``{"payload": [<event>, ...], "length": n}``. An event
identifies its table with a ``source`` object or a ``topic`` string, and contains a ``key``, the full new
row in ``after`` and an optional ``op``. This module does not depend on the mappings.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    col,
    exists,
    get,
    is_variant_null,
    lit,
    size,
    split,
    transform,
    try_variant_get,
    when,
)

from evenkeel.functions import variants
from evenkeel.functions.clock import parse_clock
from evenkeel.functions.expressions import (
    all_of,
    first_match,
    is_true,
    let,
    named_struct,
)
from evenkeel.functions.text import full_match, table_label, trim, unquote
from evenkeel.functions.variants import (
    STRICT_STRING_TYPE,
    ROOT_PATH,
    as_array,
    as_fields,
    as_string,
    is_object,
)
from evenkeel.operators.frames import (
    Steps,
    apply_column_steps,
    repartition_by_text_size,
)

UPSERT = "U"
DELETE = "D"

# Source op codes: create, update and read (initial scan) are upserts; "d" is a delete.
UPSERT_OPS = ("c", "u", "r")
DELETE_OP = "d"

Fields = dict[str, Column]

# A step derives new fields from the existing ones.
Step = Callable[[Fields], Fields]

NAME_FIELDS = ("database_name", "schema_name", "table_name")

_PAYLOAD = f"{ROOT_PATH}.payload"
_SOURCE_TYPE = f"struct<{','.join(f'{name}:{STRICT_STRING_TYPE}' for name in NAME_FIELDS)},ts_hlc:variant>"
_ENTRY_TYPE = (
    f"struct<source:{_SOURCE_TYPE},topic:{STRICT_STRING_TYPE},op:{STRICT_STRING_TYPE},updated:variant,"
    "key:variant,after:map<string,string>>"
)
_TABLE_IDENTIFIER_FIELDS = ("source_database", "schema_name", "table_name")


def repartition_requests(requests_df: DataFrame) -> DataFrame:
    """Repartition requests to balance parsing across all cores."""
    return repartition_by_text_size(requests_df, "body", "request_seq")


def parse_bodies(requests_df: DataFrame, is_spread: bool = False) -> DataFrame:
    """Add ``document``: the body parsed as a variant, or null if it is not strict JSON."""
    variants.allow_duplicate_json_keys(requests_df.sparkSession)
    repartitioned_df = requests_df if is_spread else repartition_requests(requests_df)
    return repartitioned_df.withColumn("document", variants.parse_document(col("body")))


def read_bodies(requests_df: DataFrame, is_spread: bool = False) -> DataFrame:
    """Add ``body_error``, ``resolved`` and ``batch`` (the parsed body of a row batch). Exactly one is non-null.

    A body with a ``resolved`` field is a watermark message even if it also has a payload. ``watermark`` is
    that field's clock value, if valid, and ``event_count`` is the payload size. Set ``is_spread`` if the
    requests already come from ``repartition_requests``.
    """
    return apply_column_steps(
        parse_bodies(requests_df, is_spread), _build_body_steps()
    ).drop("document", "head", "length")


def read_events(bodies_df: DataFrame) -> DataFrame:
    """Replace ``body`` and ``batch`` with an ``events`` array, which is null unless the request is a row batch.

    Each event has ``event_pos``, ``event_error``, ``op``, ``source_database``, ``schema_name``,
    ``table_name`` and ``table_label``.
    """
    return bodies_df.withColumn("events", _parse_event_headers()).drop("body", "batch")


def transform_events(*steps: Step, json_rows: bool = False) -> Column:
    """Apply ``steps`` to each event in ``batch`` and return an array of structs with the last step's fields.

    Every step receives ``event_pos``, ``event_error``, ``op``, ``stamp`` (the commit time as a variant), ``row``
    (the ``after`` fields as strings), ``sent_key`` (the raw key as a variant) and ``positional_key`` (its values, if
    it is an array). ``address`` holds the event's source_database, schema_name, table_name and table_label, and
    ``first_address`` holds those of the batch's first event. With ``json_rows``, ``sent_after`` is the row as a variant.

    Higher-order array functions copy everything they return, so all steps run inside a single ``transform``
    and intermediate fields are never returned.
    """

    def transform_entries(batch: Fields) -> Column:
        def transform_entry(entry: Column, event_pos: Column) -> Column:
            return _apply_steps(
                batch | _extract_event_fields(batch, entry, event_pos),
                [_normalize_event_fields, _validate_event, *steps],
            )

        return transform(batch["entries"], transform_entry)

    def get_first_event_fields(batch: Fields) -> Fields:
        first_event = _extract_event_fields(batch, get(batch["entries"], 0), lit(0))
        return {"first_address": _parse_table_identifier(first_event)} | {
            f"first_{name}": first_event[name] for name in ("entry", "has_source")
        }

    def parse_batch(entries: Column) -> Column:
        batch = {"entries": entries}
        return bind(
            batch,
            _parse_ambiguous_fields(entries, json_rows),
            lambda fields: bind(
                fields, get_first_event_fields(fields), transform_entries
            ),
        )

    entries = try_variant_get("batch", _PAYLOAD, f"array<{_ENTRY_TYPE}>")
    return when(col("batch").isNotNull(), let(entries, parse_batch))


def bind(
    fields: Fields, new_fields: Fields, build_expr: Callable[[Fields], Column]
) -> Column:
    """Bind ``new_fields`` in a single ``let`` and call ``build_expr`` with the existing and new fields."""
    return let(
        named_struct(**new_fields),
        lambda bound: build_expr(fields | {name: bound[name] for name in new_fields}),
    )


def _apply_steps(fields: Fields, steps: Sequence[Step]) -> Column:
    step, *remaining_steps = steps
    return (
        bind(
            fields,
            step(fields),
            lambda updated_fields: _apply_steps(updated_fields, remaining_steps),
        )
        if remaining_steps
        else named_struct(**step(fields))
    )


@cache
def _build_body_steps() -> Steps:
    document, header, event_count, declared_length = map(
        col, ("document", "head", "event_count", "length")
    )
    is_watermark = header["resolved"].isNotNull()
    is_valid = col("body_error").isNull()
    error = first_match(
        (document.isNull(), "invalid_json"),
        (header.isNull(), "expected_object"),
        (is_watermark, when(~is_true(col("resolved") != ""), "invalid_resolved")),
        (
            event_count.isNull() & ~variants.has_member(document, _PAYLOAD),
            "unsupported_shape",
        ),
        (event_count.isNull(), "missing_payload"),
        (~is_true(full_match(declared_length, r"\d+")), "missing_length"),
        (declared_length != event_count.cast("string"), "length_mismatch"),
        (event_count == 0, "empty_payload"),
    )
    return [
        {
            "head": as_fields(document, "resolved", "length", path=ROOT_PATH),
            "event_count": array_size(as_array(document, STRICT_STRING_TYPE, _PAYLOAD)),
        },
        {
            "resolved": trim(as_string(header["resolved"])),
            "length": variants.as_json(header["length"]),
        },
        {"body_error": error},
        {
            "resolved": when(is_valid, col("resolved")),
            "event_count": when(is_valid & ~is_watermark, event_count),
        },
        {
            "watermark": parse_clock(col("resolved")),
            "batch": when(event_count.isNotNull(), document),
        },
    ]


@cache
def _parse_event_headers() -> Column:
    def extract_header(event: Fields) -> Fields:
        identifier_fields = {
            name: event["address"][name]
            for name in (*_TABLE_IDENTIFIER_FIELDS, "table_label")
        }
        return {
            name: event[name] for name in ("event_pos", "event_error", "op")
        } | identifier_fields

    return transform_events(extract_header)


def _parse_ambiguous_fields(entries: Column, json_rows: bool) -> Fields:
    """Extract a batch's ``sources`` and ``afters`` as variants, only if an entry needs them.

    Only a variant distinguishes a missing field from a null or malformed one, but it is expensive to extract.
    """

    def extract_variants(field_name: str, is_needed: Column) -> Column:
        return when(
            is_needed,
            try_variant_get(
                "batch", _PAYLOAD, f"array<{variants.fields_type(field_name)}>"
            )[field_name],
        )

    def is_missing_row(entry: Column) -> Column:
        return entry["after"].isNull() & ~entry["op"].cast("string").eqNullSafe(
            DELETE_OP
        )

    return {
        "sources": extract_variants(
            "source", exists(entries, lambda entry: entry["source"].isNull())
        ),
        "afters": extract_variants(
            "after", lit(True) if json_rows else exists(entries, is_missing_row)
        ),
    }


def _extract_event_fields(batch: Fields, entry: Column, event_pos: Column) -> Fields:
    source = entry["source"]
    has_source = source.isNotNull() | get(batch["sources"], event_pos).isNotNull()
    return {
        "event_pos": event_pos,
        "entry": entry,
        "has_source": has_source,
        "stamp": when(has_source, source["ts_hlc"]).otherwise(entry["updated"]),
        "row": entry["after"],
        "sent_key": entry["key"],
        "sent_after": get(batch["afters"], event_pos),
    }


def _normalize_event_fields(event: Fields) -> Fields:
    def normalize_op(declared_op: Column) -> Column:
        return first_match(
            (declared_op.isin(*UPSERT_OPS), UPSERT),
            (declared_op == DELETE_OP, DELETE),
            (declared_op != "", None),
            (event["row"].isNotNull(), UPSERT),
            (is_variant_null(event["sent_after"]), DELETE),
        )

    # A batch should target one table, so reuse the first event's parsed identifier unless the raw names differ.
    entry = event["entry"]
    first_entry = event["first_entry"]
    same_source = all_of(
        entry["source"][name] == first_entry["source"][name] for name in NAME_FIELDS
    )
    same_topic = ~event["first_has_source"] & (entry["topic"] == first_entry["topic"])
    matches_first_table = when(event["has_source"], same_source).otherwise(same_topic)
    return {
        "address": when(matches_first_table, event["first_address"]).otherwise(
            _parse_table_identifier(event)
        ),
        "op": let(_get_declared_op(event), normalize_op),
        "positional_key": as_array(event["sent_key"], "string"),
    }


def _get_declared_op(event: Fields) -> Column:
    return trim(event["entry"]["op"].cast("string"))


def _parse_table_identifier(event: Fields) -> Column:
    """Parse the table identifier from an event's source or topic, setting ``error`` if it is missing or invalid."""
    has_source = event["has_source"]
    source = event["entry"]["source"]
    topic = trim(event["entry"]["topic"].cast("string"))

    def build_identifier(name_parts: Column) -> Column:
        database, schema, table = (trim(get(name_parts, index)) for index in range(3))
        error = first_match(
            (has_source & source.isNull(), "invalid_source"),
            (
                has_source
                & ~is_true(all_of(name != "" for name in (database, schema, table))),
                "missing_source_field",
            ),
            (~has_source & ~is_true(topic != ""), "missing_source"),
            ((size(name_parts) < 3) | array_contains(name_parts, ""), "invalid_topic"),
        )
        base_fields = {
            "error": error,
            "source_database": when(has_source, database).otherwise(get(name_parts, 0)),
        }
        return bind(
            base_fields,
            {"schema_name": let(schema, unquote), "table_name": let(table, unquote)},
            add_table_label,
        )

    def add_table_label(fields: Fields) -> Column:
        return named_struct(
            **fields,
            table_label=table_label(fields["schema_name"], fields["table_name"]),
        )

    source_names = array(*(source[name].cast("string") for name in NAME_FIELDS))
    return let(
        when(has_source, source_names).otherwise(split(topic, r"\.", 3)),
        build_identifier,
    )


def _validate_event(event: Fields) -> Fields:
    op = event["op"]
    key = event["sent_key"]
    has_after = event["sent_after"].isNotNull()
    identifier_error = event["address"]["error"]
    error = first_match(
        (event["entry"].isNull(), "invalid_row_event"),
        (identifier_error.isNotNull(), identifier_error),
        (op.isNull() & (_get_declared_op(event) != ""), "unsupported_operation"),
        (op.isNull(), when(has_after, "invalid_after").otherwise("missing_operation")),
        (key.isNull(), "missing_key"),
        (event["positional_key"].isNull() & ~is_object(key), "invalid_key"),
        (
            event["row"].isNull() & (op == UPSERT),
            when(has_after, "invalid_after").otherwise("missing_after"),
        ),
    )
    return {"event_error": error}
