"""Validate requests before their changes are applied.

A request is accepted or rejected atomically. Validation runs in five stages, and the first failing stage
determines the error: ``mapping`` (the path matches a mapping), ``body``, ``event``, ``route`` (events target
one mapped table in the mapping's database) and ``store`` (values conform to the table schema).

Events are validated as an array within the request row and exploded only once the result is known, so
validation never shuffles events. Columns that do not affect the result are derived after the explode, so
they are computed only for jobs that read them. A batch that passes every check in
``decode_fast_path_events`` is decoded there and skips the search for the first error.
"""

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    array_size,
    coalesce,
    col,
    get,
    inline,
    inline_outer,
    lit,
    transform,
    try_variant_get,
    when,
    zeroifnull,
)

from evenkeel.feed import decoding
from evenkeel.feed.messages import (
    UPSERT,
    Fields,
    transform_events,
    read_bodies,
    repartition_requests,
)
from evenkeel.feed.regular import (
    TableLayout,
    decode_fast_path_events,
    get_fast_path_layouts,
)
from evenkeel.functions.clock import parse_clock
from evenkeel.functions.expressions import first_match, let, named_struct
from evenkeel.functions.values import SqlType
from evenkeel.functions.variants import STRICT_STRING_TYPE, may_contain_word
from evenkeel.operators.frames import with_columns_no_pushdown
from evenkeel.plans.feeds import FeedPlan

# Checks in order of precedence, each with its stage and the HTTP status returned to the sender.
CHECKS = {
    "mapping_error": ("mapping", 404),
    "body_error": ("body", 400),
    "event_error": ("event", 400),
    "table_error": ("route", 400),
    "key_error": ("route", 400),
    "value_error": ("store", 500),
}

_CHANGE_FIELDS = ("event_pos", "op", "table_no", "cells")
_WORKING_COLUMNS = (
    "body",
    "batch",
    "table_nos",
    "definitions",
    "events",
    "_regular",
    "_stamp",
    "_error",
)
_VIOLATIONS_TYPE = "array<struct<column_name:string,problem:string>>"
_ERROR_TYPE = "struct<check:int,pos:int,code:string>"


def validate_events(
    requests: DataFrame,
    plan: FeedPlan,
    mixed_tables: bool = False,
    as_sent: bool = False,
    keep_values: bool = True,
    per_request: bool = False,
    only_changes: bool = False,
) -> DataFrame:
    """Return one row per decoded event, or per request with no events, with the request's validation result.

    The result consists of ``mapping_id``, ``db_name`` and ``accepted``, plus ``stage``, ``error_code``,
    ``http_status`` and ``error_pos`` for rejected requests.

    ``mixed_tables`` allows a batch to contain events for multiple tables. The other flags affect only the
    returned rows and columns; every event and value is still validated:

    - ``as_sent`` also returns the raw fields of each event's row and key as strings.
    - ``keep_values=False`` drops ``cells`` and ``key``.
    - ``per_request`` emits only the rows that ``one_per_request`` would keep, and adds ``delete_count``,
      the number of deletes among the ``event_count`` events of an accepted batch.
    - ``only_changes`` limits each event to what is needed to store it: its ``_CHANGE_FIELDS`` and key.
    """
    types = decoding.column_types(plan)
    layouts = get_fast_path_layouts(plan.tables)
    definitions = decoding.definitions(plan)
    routed = plan.join_per_mapping(
        repartition_requests(requests), plan.routes, "url_path"
    )
    decoded = (
        transform("events", lambda event: named_struct(**_select_change_fields(event)))
        if only_changes
        else col("events")
    )
    if layouts and not as_sent:
        bodies = _read_fallback_bodies(
            with_columns_no_pushdown(
                routed, _regular=_regular(layouts, types, keep_values, only_changes)
            )
        )
        decoded = coalesce("_regular", decoded)
        definitions = when(col("_regular").isNull(), definitions)
    else:
        bodies = read_bodies(routed, is_spread=True)
    validation_result = _validate_request(types, mixed_tables, as_sent)
    validated = bodies.withColumn("definitions", definitions).select(
        "*", validation_result
    )
    if per_request:
        delete_count = when(
            col("accepted"), array_size(array_remove(decoded["op"], UPSERT))
        )
        validated = validated.withColumn("delete_count", delete_count)
        decoded = F.slice(decoded, 1, 1)
    events = validated.select("*", inline_outer(decoded)).withColumns(
        decoding.build_table_metadata_columns(plan)
    )
    if not only_changes:
        raw_commit_time = try_variant_get("_stamp", "$", STRICT_STRING_TYPE).cast(
            "string"
        )
        events = events.withColumn("_stamp", raw_commit_time).withColumn(
            "commit_time", parse_clock(col("_stamp"))
        )
    columns_to_drop = [
        *(() if as_sent else ("table_columns",)),
        *(() if keep_values else ("cells", "key")),
    ]
    return events.drop(*_WORKING_COLUMNS, *columns_to_drop)


def is_first_of_request() -> Column:
    return zeroifnull("event_pos") == 0


def one_per_request(checked: DataFrame) -> DataFrame:
    """Return one row per request, for reading request-level columns."""
    return checked.filter(is_first_of_request())


def get_watermark_messages(requests: DataFrame, plan: FeedPlan) -> DataFrame:
    """Return the accepted watermark messages: ``mapping_id``, ``request_seq``, ``received_at`` and ``watermark``."""
    bodies = read_bodies(requests.filter(may_contain_word(col("body"), "resolved")))
    is_watermark_message = col("mapping_id").isNotNull() & col("resolved").isNotNull()
    messages = with_columns_no_pushdown(
        plan.with_feed(bodies, "url_path", "mapping_id"),
        is_message=is_watermark_message,
    )
    return messages.filter("is_message").select(
        "mapping_id", "request_seq", "received_at", "watermark"
    )


@lru_cache(maxsize=16)
def _regular(
    layouts: tuple[TableLayout, ...],
    types: tuple[SqlType, ...],
    keep_values: bool,
    only_changes: bool,
) -> Column:
    """Decode a fast-path batch into the same ``events`` as ``_validate_request``; null for any other request."""
    event_error, violations, error = (
        lit(None).cast(ddl) for ddl in ("string", _VIOLATIONS_TYPE, _ERROR_TYPE)
    )
    overrides = {"event_error": event_error, "source_database": col("db_name")}
    if not keep_values:
        overrides["cells"] = lit(None).cast(decoding.cells_type(types))
    if only_changes:
        return decode_fast_path_events(
            layouts,
            types,
            lambda event: _select_change_fields(event | overrides),
            read_stamps=False,
        )
    return decode_fast_path_events(
        layouts,
        types,
        lambda event: _select_event_fields(event | overrides, violations, error),
    )


def _read_fallback_bodies(requests: DataFrame) -> DataFrame:
    """Apply ``read_bodies`` without reparsing batches that the fast path already decoded into ``_regular``."""
    needs_fallback = col("_regular").isNull()
    bodies = read_bodies(
        requests.withColumn("body", when(needs_fallback, col("body"))), is_spread=True
    )
    event_count = coalesce(array_size("_regular"), "event_count")
    return bodies.withColumns(
        {
            "body_error": when(needs_fallback, col("body_error")),
            "event_count": event_count,
        }
    )


def _select_change_fields(event: Fields | Column) -> Fields:
    """Project an event to its ``_CHANGE_FIELDS``.

    Spark does not prune fields from an array function's result, so each field is built and copied for every event.
    """
    return {name: event[name] for name in _CHANGE_FIELDS}


def _select_event_fields(event: Fields, violations: Column, error: Column) -> Fields:
    field_names = (
        "event_pos",
        "event_error",
        "op",
        "table_no",
        "cells",
        "source_database",
        "table_label",
    )
    return {name: event[name] for name in field_names} | {
        "violations": violations,
        "_stamp": event["stamp"],
        "_error": error,
    }


@lru_cache(maxsize=16)
def _validate_request(
    types: tuple[SqlType, ...], mixed_tables: bool, as_sent: bool
) -> Column:
    """Return a request's validation result and decoded ``events``.

    As in ``with_columns_no_pushdown``, downstream filters do not re-evaluate them.
    """

    def build_event_fields(event: Fields) -> Fields:
        event_with_source = event | {
            name: event["address"][name] for name in ("source_database", "table_label")
        }
        fields = _select_event_fields(
            event_with_source,
            decoding.violations(event, types),
            _get_event_error(event, mixed_tables),
        )
        if as_sent:
            fields |= {name: event[name] for name in ("row", "positional_key")}
            fields["key_members"] = decoding.key_members(event, event["key_columns"])
        return fields

    def build_request_result(events: Column) -> Column:
        mapping_error = when(col("mapping_id").isNull(), "unknown_mapping")
        request_error = _ranked(
            lit(None).cast("int"),
            mapping_error=mapping_error,
            body_error=col("body_error"),
        )
        first_error = coalesce(request_error, array_min(events["_error"]))
        return let(
            first_error,
            lambda error: array(
                named_struct(events=events, **_build_validation_result(error))
            ),
        )

    json_rows = any(sql_type.is_json for sql_type in types)
    return inline(
        let(
            transform_events(
                *decoding.build_decoding_steps(types),
                build_event_fields,
                json_rows=json_rows
            ),
            build_request_result,
        )
    )


def _build_validation_result(error: Column) -> Fields:
    stage, status = (
        get(lit(list(values)), error["check"]) for values in zip(*CHECKS.values())
    )
    return {
        "accepted": error.isNull(),
        "stage": stage,
        "error_code": error["code"],
        "http_status": status,
        "error_pos": error["pos"],
    }


def _get_event_error(event: Fields, mixed_tables: bool) -> Column:
    source_table = event["address"]
    table_error = first_match(
        (source_table["source_database"] != col("db_name"), "source_database_mismatch"),
        (event["table_no"].isNull(), "source_table_not_mapped"),
    )
    if not mixed_tables:
        differs_from_first_table = (
            source_table["table_label"] != event["first_address"]["table_label"]
        )
        table_error = table_error.when(differs_from_first_table, "mixed_source_tables")
    has_key_count_mismatch = array_size(event["positional_key"]) != array_size(
        event["key_columns"]
    )
    return _ranked(
        event["event_pos"],
        event_error=event["event_error"],
        table_error=table_error,
        key_error=when(has_key_count_mismatch, "invalid_primary_key_count"),
        value_error=event["value_error"],
    )


def _ranked(event_pos: Column, **error_codes: Column) -> Column:
    """Return the first error as a (``check``, ``pos``, ``code``) struct that sorts by precedence, or null if none."""
    errors = {
        name: named_struct(check=lit([*CHECKS].index(name)), pos=event_pos, code=code)
        for name, code in error_codes.items()
    }
    return first_match(
        *((error_codes[name].isNotNull(), error) for name, error in errors.items())
    )
