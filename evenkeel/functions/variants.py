"""Strict, lossless JSON parsing on top of Spark's VARIANT type.

``parse_json`` has three limitations. It stops reading after the first value, so it accepts
``{}}`` as valid. It reformats numbers: ``12.50`` becomes ``12.5`` and a 40-digit integer becomes a double.
And it rejects strings of over 20 million characters. ``parse_document`` works around all three, and the
accessors below read its output. Each accessor returns null for a value of another JSON type
instead of coercing it.
"""

import re
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    concat_ws,
    from_json,
    get,
    is_variant_null,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    substr,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from evenkeel.functions.expressions import let

ROOT_PATH = "$[0]"

# Read a member as this type to accept only JSON strings: no other JSON type casts to it.
STRICT_STRING_TYPE = "binary"

JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

# A random sentinel that does not occur in the input. It is only used within a query and never persisted.
_NUMBER_MARKER = f"mark{uuid.uuid4().hex}"

# Matches the start of any Unicode escape for an ASCII letter, digit or underscore.
_ESCAPED_WORD_CHARACTER = r"\\u00[3-7]"

# Numbers with a fraction, an exponent or more digits than a decimal holds.
_LOSSY_NUMBER = r"-?+(?:(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?\d++)?+|[1-9]\d{38,}+)(?=\s*+[,\]}])"
_VALUE_PREFIX = r"[:,\[]\s*+"
_LOSSLESS_TEXT = rf'(?:{JSON_STRING}|[^":,\[]++|{_VALUE_PREFIX}(?!{_LOSSY_NUMBER}))*+'
_UP_TO_LOSSY_NUMBER = rf"\G({_LOSSLESS_TEXT}{_VALUE_PREFIX})({_LOSSY_NUMBER})"

# Strings above this size may exceed the parser's limit, so they are parsed as arrays of chunks.
# Chunk boundaries never split an escape sequence or a surrogate pair.
_LONG_STRING_BYTES = 16_000_000
_STRING_CHUNK = r"(?:[^\\]{1,1000}+|\\u[dD][89abAB]..\\u....|\\u....|\\.){1,1000}+"
_OPENING = f'["{_NUMBER_MARKER}",null,"'
_SEAM = f'","{_NUMBER_MARKER}","'
_CLOSING = f'","{_NUMBER_MARKER}"]'

# Spark's size limit for a variant value.
MAX_DOCUMENT_BYTES = 128 << 20

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unfit",
}

# Matches what ``from_json`` writes to a string field for an object, an array or a number other than a plain integer.
_REFORMATTED_VALUE = r'[\[{]|(?:-0|-?\d++[.eE][\d.eE+-]*+|"?-?Infinity"?)\z'


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only exposes this as a session setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Column, keep_spellings: bool = True) -> Column:
    """Parse JSON into a variant with the value at ``ROOT_PATH``; return null unless it is exactly one value.

    The text is parsed as the first element of an array, followed by a sentinel. The sentinel is the
    second element only if the value has no trailing content. With ``keep_spellings``, the few documents
    with numbers that Spark could reformat are reparsed with those encoded as ``[sentinel, "literal"]``.
    Unparsable input that exceeds the variant size limit fails the job instead of being treated as invalid.
    """
    wrapped = concat(lit("["), text, lit(f',{{"{_NUMBER_MARKER}":0}}]'))

    def validate(source: Column, document: Column) -> Column:
        is_single_value = has_member(document, f"$[1].{_NUMBER_MARKER}")
        if keep_spellings:
            lossless = try_parse_json(
                regexp_replace(
                    source, _UP_TO_LOSSY_NUMBER, f'$1["{_NUMBER_MARKER}","$2"]'
                )
            )
            has_lossy_number = source.rlike(_VALUE_PREFIX + _LOSSY_NUMBER)
            document = when(has_lossy_number, lossless).otherwise(document)
        is_too_large = document.isNull() & (octet_length(source) > MAX_DOCUMENT_BYTES)
        size_error = raise_error(
            f"a JSON text of more than {MAX_DOCUMENT_BYTES} bytes cannot be parsed"
        )
        return when(is_single_value, document).when(is_too_large, size_error)

    parsable = when(
        octet_length(text) > _LONG_STRING_BYTES, _split_long_strings(wrapped)
    ).otherwise(wrapped)
    return let(
        parsable,
        lambda source: let(
            try_parse_json(source), lambda document: validate(source, document)
        ),
    )


def parse_typed(text: Column, members: StructType) -> Column:
    """Parse JSON into a struct; return null unless it is exactly one object matching the ``members`` schema.

    This is much cheaper than extracting fields from a variant, but loses information. Only a variant field
    distinguishes a JSON null from a missing member, and a string field accepts any value: see ``may_be_reformatted``.
    Input large enough to exceed the parser's string length limit also returns null.
    """
    wrapped = concat(
        lit(f'{{"{_NUMBER_MARKER}":['), text, lit(f',{{"{_NUMBER_MARKER}":0}}]}}')
    )
    array_type = ArrayType(StructType([*members]).add(_NUMBER_MARKER, "integer"))

    def validate(parsed: Column) -> Column:
        is_single_value = get(parsed[_NUMBER_MARKER], 1)[_NUMBER_MARKER].isNotNull()
        return when(
            parsed["unfit"].isNull() & is_single_value, get(parsed[_NUMBER_MARKER], 0)
        )

    parsed = from_json(
        wrapped,
        StructType().add(_NUMBER_MARKER, array_type).add("unfit", "string"),
        _STRICT_JSON_OPTIONS,
    )
    return when(octet_length(text) <= _LONG_STRING_BYTES, let(parsed, validate))


def may_be_reformatted(field: Column) -> Column:
    """Return false only if a ``parse_typed`` string field holds a string's content or another value verbatim."""
    return field.rlike(rf"\A(?:{_REFORMATTED_VALUE})")


def may_contain_word(text: Column, word: str) -> Column:
    """Return false only if no string in the JSON text can contain the word, literally or escaped.

    This is far cheaper than parsing, so use it as a prefilter when most rows are irrelevant.
    """
    may_be_escaped = text.contains("\\")
    if re.fullmatch(r"\w+", word, re.ASCII):
        may_be_escaped &= text.rlike(_ESCAPED_WORD_CHARACTER)
    return text.contains(word) | may_be_escaped


def has_member(value: Column, path: str) -> Column:
    """Return whether the path exists. A JSON null counts as present."""
    return try_variant_get(value, path, "variant").isNotNull()


def fields_type(*names: str) -> str:
    """Build the DDL string for the struct that ``as_fields`` returns."""
    return f"struct<{','.join(f'`{name}`:variant' for name in names)}>"


def as_fields(value: Column, *names: str, path: str = "$") -> Column:
    """Extract the named members of an object as a struct of variants. Missing members are null."""
    return try_variant_get(value, path, fields_type(*names))


def is_object(value: Column) -> Column:
    return as_fields(value).isNotNull()


def as_object(value: Column, member_type: str = "variant") -> Column:
    """Extract all members of an object as a map. Members read as ``string`` need ``restore_numbers``."""
    return try_variant_get(value, "$", f"map<string,{member_type}>")


def as_array(value: Column, element_type: str = "variant", path: str = "$") -> Column:
    """Extract the elements of an array. Elements read as ``string`` need ``restore_numbers``."""
    is_number = try_variant_get(value, f"{path}[0]", "binary").eqNullSafe(
        lit(_NUMBER_MARKER).cast("binary")
    )
    elements = try_variant_get(value, path, f"array<{element_type}>")
    # Looking up a missing path is slow, so only check the first element when the value is an array.
    return let(elements, lambda array: when(array.isNotNull() & ~is_number, array))


def as_string(value: Column) -> Column:
    """Extract the content of a JSON string."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Extract a JSON integer that fits in 64 bits; ``2.0`` and ``"2"`` return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_json(value: Column) -> Column:
    """Serialize a value as compact JSON, preserving every digit. A JSON null returns null."""
    return when(~is_variant_null(value), _strip_number_markers(to_json(value)))


def restore_numbers(text: Column) -> Column:
    """Decode a value read as ``string``: strings yield their content, other values match ``as_json``."""
    chunks = array_remove(from_json(text, "array<string>"), _NUMBER_MARKER)
    restored = when(text.startswith(_OPENING), concat_ws("", chunks)).otherwise(
        _strip_number_markers(text)
    )
    return when(text.contains(_NUMBER_MARKER), restored).otherwise(text)


def _split_long_strings(json_text: Column) -> Column:
    def split_token(token: Column) -> Column:
        content = substr(token, lit(2), length(token) - 2)
        chunks = array_join(regexp_extract_all(content, lit(_STRING_CHUNK), 0), _SEAM)
        is_long = token.startswith('"') & (octet_length(token) > _LONG_STRING_BYTES)
        return when(is_long, concat(lit(_OPENING), chunks, lit(_CLOSING))).otherwise(
            token
        )

    return concat_ws(
        "",
        transform(
            regexp_extract_all(json_text, lit(f'{JSON_STRING}|[^"]++|"'), 0),
            split_token,
        ),
    )


def _strip_number_markers(json_text: Column) -> Column:
    for marker, replacement in ((_OPENING, '"'), (_CLOSING, '"'), (_SEAM, "")):
        json_text = replace(json_text, lit(marker), lit(replacement))
    return regexp_replace(json_text, rf'\["{_NUMBER_MARKER}","([^"]*)"\]', "$1")
