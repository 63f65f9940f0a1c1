"""Fallback parsing for JSON documents that exceed the JVM parser's limits.

That parser is limited to 1,000 levels of nesting, 1,000-digit numbers and 50,000-character keys. A valid document
that exceeds these limits is rewritten to fit: long numbers, and containers that the caller does not traverse, are
encoded as strings holding their JSON text. ``from_json`` returns the same text either way, so no value changes.
A long key is also encoded as a string value, in a separate object member.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Collection

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column

from quayside.functions.per_text import map_texts

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keys of the two members that replace a member whose key is too long.
SPLIT_KEY, SPLIT_VALUE = "#key", "#value"

_TOKEN_PATTERN = re.compile(
    r"""[ \t\r\n]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
        | (?P<scalar>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)
        | (?P<mark>.)
    )""",
    re.VERBOSE | re.DOTALL,
)
_VALUE_START_TOKENS = {"string", "scalar", "[", "{"}
_CLOSING_BRACKETS = {"[": "]", "{": "}"}
_DEPTH_DELTAS = {"[": 1, "{": 1, "]": -1, "}": -1}
_MAX_NUMBER_LENGTH = 500
_MAX_KEY_LENGTH = 20_000


def enforce_parser_limits(
    document: Column, max_depth: int, traversed_keys: Collection[str]
) -> Column:
    """Rewrite a document to fit the parser's limits, or return null if it is null or invalid JSON.

    Containers in the outer ``max_depth`` levels are preserved, unless they are under a key that is not in
    ``traversed_keys``. In preserved objects, a member whose key exceeds 20,000 characters is split into two
    consecutive members: the full key under ``SPLIT_KEY`` and the value under ``SPLIT_VALUE``.
    """

    def rewrite_if_valid(text: str | None) -> str | None:
        return (
            _rewrite_within_limits(text, max_depth, traversed_keys)
            if text and _is_valid_json(text)
            else None
        )

    return map_texts(document, rewrite_if_valid, pa.string())


def _is_valid_json(text: str) -> bool:
    """Validate JSON with an explicit stack, because Python's parser has limits too."""
    bracket_stack, expected = [], _VALUE_START_TOKENS
    for token in _TOKEN_PATTERN.finditer(text.rstrip(" \t\r\n")):
        token_type = (
            "key"
            if token["string"] and "key" in expected
            else token["mark"] or token.lastgroup
        )
        if token_type not in expected:
            return False
        if token_type in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[token_type])
            expected = (
                {"key", "}"} if token_type == "{" else {*_VALUE_START_TOKENS, "]"}
            )
        elif token_type == "key":
            expected = {":"}
        elif token_type in (",", ":"):
            expected = (
                {"key"}
                if (token_type, bracket_stack[-1]) == (",", "}")
                else _VALUE_START_TOKENS
            )
        else:
            if token_type in _CLOSING_BRACKETS.values():
                bracket_stack.pop()
            expected = {",", bracket_stack[-1]} if bracket_stack else set()
    return not expected


def _rewrite_within_limits(
    text: str, max_depth: int, traversed_keys: Collection[str]
) -> str:
    fragments = []
    depth = 0
    key = None
    tokens = _TOKEN_PATTERN.finditer(text.rstrip(" \t\r\n"))
    for token in tokens:
        fragment = token[token.lastgroup]
        parent_key = key
        key = None
        if fragment in _CLOSING_BRACKETS and (
            depth == max_depth or parent_key not in (None, *traversed_keys)
        ):
            start, open_brackets = token.start("mark"), 1
            while open_brackets:
                token = next(tokens)
                open_brackets += _DEPTH_DELTAS.get(token["mark"], 0)
            fragment = json.dumps(text[start : token.end()])
        elif fragment == ":":
            key = json.loads(fragments.pop())
            quoted_key = json.dumps(key)
            fragment = (
                f'"{SPLIT_KEY}":{quoted_key},"{SPLIT_VALUE}":'
                if len(key) > _MAX_KEY_LENGTH
                else f"{quoted_key}:"
            )
        elif token["scalar"] and len(fragment) > _MAX_NUMBER_LENGTH:
            fragment = f'"{fragment}"'
        depth += _DEPTH_DELTAS.get(fragment, 0)
        fragments.append(fragment)
    return "".join(fragments)
