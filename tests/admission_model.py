"""Pure-Python reference implementation of request admission and shadow tables, used to verify the Spark jobs."""

import json
import re
from datetime import datetime, timezone
from decimal import Decimal

# Family catalog schemas: table -> (primary key columns, {column: (type, is_required)}).
TABLES = {
    "public.parents": (
        ["id"],
        {"id": ("int8", True), "name": ("text", True), "size": ("int8", False)},
    ),
    "public.children": (
        ["id"],
        {
            "id": ("int8", True),
            "parent_id": ("int8", False),
            "born_at": ("instant", False),
        },
    ),
    "public.notes": ([], {"text": ("text", False)}),
}


class RequestRejectedError(Exception):
    """Raised with (stage, error code, event position) when a request fails validation."""


class RawJsonNumber(Decimal):
    """A JSON number with a fraction or an exponent that preserves its original text."""

    def __init__(self, raw_text):
        self.spelling = raw_text


def admit(mapping_id, body, tables_by_mapping):
    """Validate a request and return its changes as (label, op, row) tuples."""
    if mapping_id not in tables_by_mapping:
        raise RequestRejectedError("mapping", "unknown_mapping", None)
    events = [_parse_event(entry, pos) for pos, entry in enumerate(_parse_body(body))]
    for pos, (database, label, _, _) in enumerate(events):
        _require(
            database == f"db_{mapping_id}", "route", "source_database_mismatch", pos
        )
        _require(
            label in tables_by_mapping[mapping_id],
            "route",
            "source_table_not_mapped",
            pos,
        )
        _require(label == events[0][1], "route", "mixed_source_tables", pos)
    for pos, (_, label, _, entry) in enumerate(events):
        is_valid_key = isinstance(entry["key"], dict) or len(entry["key"]) == len(
            TABLES[label][0]
        )
        _require(is_valid_key, "route", "invalid_primary_key_count", pos)
    return [
        (label, op, _decode_row(label, op, entry, pos))
        for pos, (_, label, op, entry) in enumerate(events)
    ]


def apply_requests(requests, tables_by_mapping):
    """Apply requests in order and return rejections (request_seq, stage, code, position) and shadow rows by label."""
    rejections = []
    shadow_tables = {label: {} for label in TABLES}
    for seq, (mapping_id, body) in enumerate(requests, start=1):
        try:
            changes = admit(mapping_id, body, tables_by_mapping)
        except RequestRejectedError as rejection:
            rejections.append((seq, *rejection.args))
            continue
        for pos, (label, op, row) in enumerate(changes):
            row_key = (mapping_id, row["id"]) if TABLES[label][0] else (seq, pos)
            shadow_tables[label][row_key] = (
                (mapping_id, *row.values()) if op == "U" else None
            )
    return rejections, {
        label: list(filter(None, rows.values()))
        for label, rows in shadow_tables.items()
    }


def _require(condition, stage, code, pos=None):
    if not condition:
        raise RequestRejectedError(stage, code, pos)


def _strip_text(value):
    return value.strip() if isinstance(value, str) else ""


def _parse_body(body):
    try:
        document = json.loads(body, parse_float=RawJsonNumber, parse_constant=int)
    except (TypeError, ValueError):
        raise RequestRejectedError("body", "invalid_json", None) from None
    _require(isinstance(document, dict), "body", "expected_object")
    if "resolved" in document:
        _require(_strip_text(document["resolved"]), "body", "invalid_resolved")
        return []
    _require("payload" in document, "body", "unsupported_shape")
    _require(isinstance(document["payload"], list), "body", "missing_payload")
    _require(
        type(document.get("length")) is int and document["length"] >= 0,
        "body",
        "missing_length",
    )
    _require(document["length"] == len(document["payload"]), "body", "length_mismatch")
    _require(document["payload"], "body", "empty_payload")
    return document["payload"]


def _parse_event(entry, pos):
    _require(isinstance(entry, dict), "event", "invalid_row_event", pos)
    if "source" in entry:
        _require(isinstance(entry["source"], dict), "event", "invalid_source", pos)
        names = [
            _strip_text(entry["source"].get(f"{part}_name"))
            for part in ("database", "schema", "table")
        ]
        _require(all(names), "event", "missing_source_field", pos)
    else:
        _require(_strip_text(entry.get("topic")), "event", "missing_source", pos)
        names = _strip_text(entry["topic"]).split(".", 2)
        _require(len(names) == 3 and all(names), "event", "invalid_topic", pos)
    if raw_op := _strip_text(entry.get("op")):
        _require(raw_op in ("c", "u", "r", "d"), "event", "unsupported_operation", pos)
        op = "D" if raw_op == "d" else "U"
    else:
        _require("after" in entry, "event", "missing_operation", pos)
        _require(
            isinstance(entry["after"], (dict, type(None))),
            "event",
            "invalid_after",
            pos,
        )
        op = "D" if entry["after"] is None else "U"
    _require("key" in entry, "event", "missing_key", pos)
    _require(isinstance(entry["key"], (dict, list)), "event", "invalid_key", pos)
    _require(op == "D" or "after" in entry, "event", "missing_after", pos)
    _require(
        op == "D" or isinstance(entry["after"], dict), "event", "invalid_after", pos
    )
    unquoted = (
        re.sub(r'(?s)^"(.*)"$', lambda match: match[1].replace('""', '"'), name.strip())
        for name in names[1:]
    )
    return names[0], ".".join(unquoted), op, entry


def _decode_row(label, op, entry, pos):
    key_columns, columns = TABLES[label]
    _require(op == "U" or key_columns, "store", "keyless_delete", pos)
    raw_row = entry["after"] if op == "U" else entry["key"]
    raw_row = raw_row if isinstance(raw_row, dict) else dict(zip(key_columns, raw_row))
    try:
        row = {
            name: _cast_value(raw_row.get(name), columns[name][0])
            for name in (columns if op == "U" else key_columns)
        }
    except ValueError:
        raise RequestRejectedError("store", "bad_value", pos) from None
    has_required_values = all(row[name] is not None for name in row if columns[name][1])
    _require(op == "D" or has_required_values, "store", "null_value", pos)
    return row


def _cast_value(value, type_name):
    if value is None:
        return None
    text = value if isinstance(value, str) else _to_json(value)
    if type_name == "text":
        return text
    if (
        type_name == "int8"
        and re.fullmatch(r"[+-]?[0-9]+", text)
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    if type_name == "instant" and re.match(r"\d{4}-\d\d-\d\d[T ]\d\d:", text):
        timestamp = datetime.fromisoformat(text.replace("Z", "+00:00"))
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    raise ValueError(text)


def _to_json(value):
    if isinstance(value, RawJsonNumber):
        return value.spelling
    if isinstance(value, list):
        return f"[{','.join(map(_to_json, value))}]"
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
