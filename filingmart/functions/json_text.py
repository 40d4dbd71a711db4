"""Helpers that preserve the original text of JSON values through parsing.

Spark's JSON reader parses every fractional number as a double, so ``1.50`` becomes ``1.5`` and long numbers lose
precision. It also re-serializes arrays and objects, and the number ``0`` read as text is indistinguishable from the
string ``"0"``. Such values are therefore quoted before a payload is parsed. Numbers and booleans are also prefixed with
a marker, which is stripped when the value is used.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    concat,
    concat_ws,
    expr,
    from_json,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    split,
    substring_index,
    to_json,
    when,
    zip_with,
)

# Randomized per process, so that no payload can contain it accidentally or maliciously. It is never persisted.
LITERAL_MARKER = f"m{uuid.uuid4().hex[-15:]}"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Matches the closing quote of a key with an unquoted value. An opening or escaped quote always follows one of the
# characters that the lookbehind excludes, so nothing inside a string can match.
_KEY_END_PATTERN = r'"(?=\s*+:\s*+[-\dtf])(?<![\\\s:,{\[]")\s*+:\s*+'
_LITERAL_PATTERN = r"true|false|-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Non-zero integers survive parsing unchanged, and most payloads have no other unquoted values.
_NEEDS_MARKER_PATTERN = r':(?!")\s*+(?:[tf0]|-0|-?\d++[.eE])'

_NON_BRACKET_PATTERN = rf'{JSON_STRING_PATTERN}|[^"\[\]{{}}]++'
_MAX_NESTING_DEPTH = 32


def mark_unquoted_literals(payload: Column) -> Column:
    """Quote and mark all numeric and boolean object values in a payload, if any of them needs a marker."""
    marked = regexp_replace(
        payload, f"{_KEY_END_PATTERN}({_LITERAL_PATTERN})", f'":"{LITERAL_MARKER}$1"'
    )
    return when(payload.rlike(_NEEDS_MARKER_PATTERN), marked).otherwise(payload)


def quote_nested_fields(payload: Column, key: str) -> Column:
    """Convert array and object fields to strings within the object, or list of objects, under ``key``.

    Malformed values are left for the JSON reader to reject. A value nested more than 32 levels deep, and any after it,
    is left for the reader to re-serialize.
    """
    nested_pattern = "(?!)"
    for _ in range(_MAX_NESTING_DEPTH):
        nested_pattern = rf"[\[{{](?:{_NON_BRACKET_PATTERN}|{nested_pattern})*+[\]}}]"
    # Each match resumes where the previous one ended, skipping scalar fields and object boundaries up to a nested value.
    prefix_pattern = rf'(?:(?<!\\)"{key}"\s*+:\s*+\[?+\s*+\{{|\G(?!\A))(?:{_NON_BRACKET_PATTERN}|\}}\s*+,\s*+\{{)*+'
    pattern = lit(f"({prefix_pattern})({nested_pattern})")
    prefixes, values = (regexp_extract_all(payload, pattern, group) for group in (1, 2))

    def quote_match(prefix: Column, value: Column) -> Column:
        is_json = from_json(
            concat(lit("["), value, lit("]")), "array<string>", STRICT_JSON_OPTIONS
        ).isNotNull()
        return concat(
            prefix,
            when(is_json, btrim(to_json(array(value)), lit("[]"))).otherwise(value),
        )

    replacements = zip_with(prefixes, values, quote_match)
    segments = zip_with(
        split(payload, pattern),
        replacements,
        lambda unmatched, match: concat_ws("", unmatched, match),
    )
    return array_join(segments, "")


def strip_literal_marker(value: Column) -> Column:
    """Restore the original text of a value read from a marked payload."""
    unmarked = regexp_replace(
        value, f'^{LITERAL_MARKER}|"{LITERAL_MARKER}([^"]*)"', "$1"
    )
    return when(value.contains(LITERAL_MARKER), unmarked).otherwise(value)


def to_free_text(value: Column) -> Column:
    """Like :func:`strip_literal_marker`, but map null, false and numeric zero to ``""`` and true to ``"True"``."""
    is_falsy = value.isNull() | value.rlike(
        rf"^{LITERAL_MARKER}(?:false|-?[0.]+(?:[eE].*)?)\z"
    )
    return (
        when(is_falsy, "")
        .when(value == f"{LITERAL_MARKER}true", "True")
        .otherwise(strip_literal_marker(value))
    )


def deduplicate_map_keys(map_col: str) -> Column:
    """Deduplicate the keys of a map parsed from a JSON object, keeping the last value for each key."""
    keys_sql = f"map_keys({map_col})"
    is_last_sql = f"(entry, place) -> place + array_position(reverse({keys_sql}), entry.key) = size({map_col})"
    deduped_sql = f"map_from_entries(filter(map_entries({map_col}), {is_last_sql}))"
    return expr(
        f"if(size(array_distinct({keys_sql})) < size({map_col}), {deduped_sql}, {map_col})"
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    type_name = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(type_name.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), lower(type_name))
        .when(type_name == "VOID", "null")
        .otherwise("number")
    )
