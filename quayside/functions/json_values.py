"""Parse loosely typed JSON on the JVM while preserving each value's original type.

With a string schema, ``from_json`` returns any value as text, so ``7`` and ``"7"`` are indistinguishable, as are an
array and a string containing its JSON text. ``VARIANT`` preserves types, but rejects objects with duplicate keys.
``parse_json`` therefore prefixes every string with a marker. The other functions take such a *marked value*:
text whose first character identifies its type, or null for JSON ``null``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    col,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    map_entries,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    when,
)

from quayside.functions.json_limits import SPLIT_KEY, SPLIT_VALUE, enforce_parser_limits
from quayside.operators.costly import compute_once
from quayside.schemas import to_ddl

_STRING_MARKER = "~"
_STRING_BODY_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def parse_json(document: Column) -> Column:
    """Return the document's marked value in a one-element array; empty if it is null or the JVM parser rejects it."""
    return _parse_marked(_mark_strings(document))


def with_parsed_json(
    df: DataFrame,
    output_col: str,
    document: Column,
    max_depth: int,
    keys: Sequence[str],
) -> DataFrame:
    """Add a column with the ``parse_json`` result, including for valid documents beyond the parser's limits.

    Only documents that the JVM parser rejects are sent to Python. The caller may traverse up to ``max_depth``
    levels of containers and, within objects, only the members under ``keys``.
    """
    parsed_df = compute_once(df, **{output_col: parse_json(document)})
    parse_failed = size(output_col) == 0
    rewritten = enforce_parser_limits(
        when(parse_failed, _mark_strings(document)),
        max_depth,
        [_STRING_MARKER + key for key in keys],
    )
    fallback_df = compute_once(parsed_df, _fitted=rewritten)
    parsed_value = when(
        col("_fitted").isNotNull(), _parse_marked(col("_fitted"))
    ).otherwise(col(output_col))
    return compute_once(fallback_df, **{output_col: parsed_value}).drop("_fitted")


def is_object(value: Column) -> Column:
    """Return whether the value is a JSON object. The result is never null."""
    return value.isNotNull() & value.startswith("{")


def type_name(value: Column) -> Column:
    """Return the JSON type: ``null``, ``string``, ``object``, ``array``, ``boolean`` or ``number``."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def as_text(value: Column) -> Column:
    """Return a string's content, or any other value as JSON text."""
    content = substr(value, lit(2))
    unmarked = regexp_replace(
        value, f'(?s)"{_STRING_MARKER}{_STRING_BODY_PATTERN}', '"$1'
    )
    return (
        when(value.startswith(_STRING_MARKER), content)
        .when(value.contains('"'), unmarked)
        .otherwise(value)
    )


def array_elements(value: Column) -> Column:
    """Return an array's elements as marked values, or null if the value is not an array."""
    return when(
        value.startswith("["), from_json(value, "array<string>", _STRICT_JSON_OPTIONS)
    )


def field(value: Column, key: str) -> Column:
    """Return an object's marked value for a case-sensitive key. For a duplicate key, return the last value."""
    return when(
        is_object(value),
        from_json(
            value, to_ddl({_STRING_MARKER + key: "string"}), _STRICT_JSON_OPTIONS
        )[_STRING_MARKER + key],
    )


def records(objects: Column, keys: Sequence[str]) -> Column:
    """Parse an array containing only objects into structs holding the ``field`` value for each key."""
    marked_ddl, plain_ddl = (
        to_ddl({prefix + key: "string" for key in keys})
        for prefix in (_STRING_MARKER, "")
    )
    return from_json(
        objects, f"array<struct<{marked_ddl}>>", _STRICT_JSON_OPTIONS
    ).cast(f"array<struct<{plain_ddl}>>")


def has_key(value: Column, key: str) -> Column:
    """Return whether an object contains the key, even if its value is ``null``."""
    return array_contains(json_object_keys(value), _STRING_MARKER + key)


def object_members(value: Column) -> Column:
    """Return an object's members as an array of ``key`` and marked ``value``; a duplicate key keeps its last value."""

    def merge_split_members(entries: Column) -> Column:
        # The document's own keys are marked, so they cannot collide with SPLIT_KEY or SPLIT_VALUE.
        def restore_key(entry: Column, index: Column) -> Column:
            key = when(
                entry["key"] == SPLIT_VALUE, get(entries, index - 1)["value"]
            ).otherwise(entry["key"])
            return entry.withField("key", key)

        return F.filter(
            transform(entries, restore_key), lambda entry: entry["key"] != SPLIT_KEY
        )

    def deduplicate_keys(entries: Column) -> Column:
        keys = entries["key"]
        first_occurrences = F.filter(
            entries,
            lambda entry, index: array_position(keys, entry["key"]) == index + 1,
        )
        return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
            first_occurrences
        )

    parsed_entries = map_entries(
        from_json(value, "map<string,string>", _STRICT_JSON_OPTIONS)
    )
    reversed_entries = reverse(transform(array(parsed_entries), merge_split_members)[0])
    unique_entries = transform(array(reversed_entries), deduplicate_keys)[0]
    return transform(
        unique_entries,
        lambda entry: struct(
            as_text(entry["key"]).alias("key"), entry["value"].alias("value")
        ),
    )


def _mark_strings(document: Column) -> Column:
    return regexp_replace(
        document, f'(?s)"{_STRING_BODY_PATTERN}', f'"{_STRING_MARKER}$1'
    )


def _parse_marked(marked_json: Column) -> Column:
    # from_json ignores anything after the first value. The document is valid only if it is directly followed by
    # the "end" sentinel, which no marked string can equal.
    wrapped = from_json(
        concat(lit("["), marked_json, lit(',"end"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    valid = F.filter(
        array(wrapped), lambda parts: (size(parts) == 2) & (get(parts, 1) == "end")
    )
    return transform(valid, lambda parts: parts[0])
