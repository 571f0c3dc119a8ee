"""Strict parsing of JSON payloads with Spark's built-in parser.

``from_json`` coerces any value to a string when the schema asks for one, so ``true`` and ``"true"``
are indistinguishable. Where the JSON type matters, each string literal is prefixed with a marker
before parsing, so the first character of a value identifies its type.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The parser's default depth and length limits could reject an event because of an unused field.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}
# Field name length is the only parser limit that cannot be raised.
_MAX_NAME_LENGTH = 50_000
_STRING_MARKER = "s"
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"?'


def _mark_strings(payload: Column) -> Column:
    return F.regexp_replace(
        payload, f'(?s)"({_STRING_TAIL_PATTERN})', f'"{_STRING_MARKER}$1'
    )


def _blank_long_field_names(payload: Column) -> Column:
    """Blank out long, valid field names in payloads big enough to exceed the name length limit."""
    # Event field names are shorter than this, even with every character escaped.
    length_lookahead = r'(?=(?:[^"\\]|\\.){64})'
    valid_chars = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
    long_name = rf'("){length_lookahead}{valid_chars}(")(?=[ \t\r\n]*+:)'
    sanitized = F.regexp_replace(
        payload, f'(?s){long_name}|("{_STRING_TAIL_PATTERN})', "$1$2$3"
    )
    return F.when(F.octet_length(payload) >= _MAX_NAME_LENGTH, sanitized).otherwise(
        payload
    )


def _quote_fractions(payload: Column) -> Column:
    """Quote the floating-point literals in a valid payload to preserve their original text."""
    skip_pattern = rf'(?:"{_STRING_TAIL_PATTERN}|-?\d++(?![.eE])|[^"\d-]++)*+'
    return F.regexp_replace(
        payload, rf"(?s)\G({skip_pattern})(-?\d[\d.eE+-]*+)", '$1"$2"'
    )


def _json_kind(marked_value: Column) -> Column:
    return (
        F.when(marked_value.isNull(), "null")
        .when(marked_value.startswith(_STRING_MARKER), "string")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def is_blank(payload: Column) -> Column:
    """Check whether a payload is null, empty or only JSON whitespace."""
    return payload.isNull() | payload.rlike(r"^[ \t\r\n]*+\z")


def starts_with_bracket(payload: Column, bracket: str) -> Column:
    """Check whether the first character after any JSON whitespace is ``bracket``."""
    return payload.rlike(rf"^[ \t\r\n]*+{re.escape(bracket)}")


def parse_event_fields(payload: Column) -> Column:
    """Parse a payload's leading JSON object into ``id``, ``timestamp`` and ``type`` strings.

    Trailing text and other fields are ignored, and duplicate keys use the last value. The struct's
    ``unparsed`` field is set if the payload does not start with a complete, strictly valid object.
    """
    return F.from_json(
        _blank_long_field_names(payload),
        "id STRING, timestamp STRING, type STRING, unparsed STRING",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "unparsed"},
    )


def _string_field(payload: Column, name: str) -> Column:
    """Return a top-level field if it is a JSON string, otherwise null. Reparses the payload."""
    marked = _mark_strings(_blank_long_field_names(payload))
    value = F.from_json(marked, f"{_STRING_MARKER}{name} STRING", _STRICT_JSON_OPTIONS)[
        f"{_STRING_MARKER}{name}"
    ]
    return F.get(F.regexp_extract_all(value, F.lit(f"(?s)^{_STRING_MARKER}(.*)")), 0)


def is_string_field(payload: Column, name: str) -> Column:
    """Check whether a top-level field is a JSON string. Reparses the payload."""
    return _string_field(payload, name).isNotNull()


def string_or_number(payload: Column, name: str, value: Column) -> Column:
    """Return field ``name`` if it is a string or number, preserving a number's original text.

    The payload is reparsed only in the rare case that the parsed ``value`` is ambiguous: it looks
    like a boolean, an object, an array or the parser's rendering of a floating-point number.
    """
    is_ambiguous = (
        value.isin("true", "false", '"Infinity"', '"-Infinity"')
        | value.startswith("{")
        | value.startswith("[")
        | (value.contains(".") & value.rlike(r"^-?\d++\.\d++(E-?\d++)?\z"))
    )
    return F.when(
        is_ambiguous, _string_field(_quote_fractions(payload), name)
    ).otherwise(value)


def normalize_payload(payload: Column) -> Column:
    """Blank plain string values and truncate numbers, preserving keys, types and syntax errors.

    Most messages from the same producer normalize to the same string.
    """
    plain_value = r'(")[^"\\\x00-\x1f]*+(")(?![ \t\r\n]*+:)'
    other_string = r'("(?:[^"\\]++|\\.)*+"?)'
    digits = r"([1-9])\d++"
    return F.regexp_replace(
        payload, f"(?s){plain_value}|{other_string}|{digits}", "$1$2$3$4"
    )


def field_kinds(payload: Column) -> Column:
    """List an object's top-level fields as ``(field_name, json_kind)``, including duplicates."""
    fields = F.from_json(
        _mark_strings(payload), "MAP<STRING, STRING>", _STRICT_JSON_OPTIONS
    )
    return F.transform(
        F.map_entries(fields),
        lambda field: F.struct(
            F.substr(field["key"], F.lit(len(_STRING_MARKER) + 1)).alias("field_name"),
            _json_kind(field["value"]).alias("json_kind"),
        ),
    )


def extract_array_objects(payload: Column) -> Column:
    """Extract the objects directly inside a payload's leading array as JSON strings.

    Floating-point literals are quoted to preserve their original text. Returns null if the payload
    does not start with a complete, strictly valid array.
    """
    sanitized = _blank_long_field_names(payload)
    objects = F.zip_with(
        F.from_json(_quote_fractions(sanitized), "ARRAY<STRING>", _STRICT_JSON_OPTIONS),
        F.from_json(_mark_strings(sanitized), "ARRAY<STRING>", _STRICT_JSON_OPTIONS),
        lambda text, marked: F.when(marked.startswith("{"), text),
    )
    return F.when(starts_with_bracket(payload, "["), F.array_compact(objects))
