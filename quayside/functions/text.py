"""Column expressions for trimming, normalizing and comparing strings."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sha2,
    unhex,
)

_MAX_LETTERS_FOR_CASE_VARIANTS = 4


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only ASCII spaces."""
    return regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


def strip_or_default(text: Column | str, default: str = "") -> Column:
    """Trim text and replace null with a default. Intended for key columns, which must not be null."""
    return coalesce(strip(text), lit(default))


def fold(text: Column | str) -> Column:
    """Trim and lowercase text so that values differing only in case or padding compare equal."""
    return lower(strip(text))


def normalize_case_and_whitespace(text: Column | str) -> Column:
    """Apply ``fold`` and collapse each run of internal whitespace to a single space."""
    return regexp_replace(fold(text), r"(?U)\s+", " ")


def equals_ignoring_case(text: Column, word: str) -> Column:
    """Return whether the untrimmed text equals the word, ignoring case, or null for null input.

    A short word is matched against a list of its case variants. Unlike ``lower(text) == word``, that predicate
    can be pushed down to the file scan.
    """
    if len(word) > _MAX_LETTERS_FOR_CASE_VARIANTS or not word.isascii():
        return lower(text) == word.lower()
    case_variants = {
        "".join(letters) for letters in product(*zip(word.lower(), word.upper()))
    }
    return text.isin(sorted(case_variants))


def fingerprint(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest to use as a join or grouping key in place of long text."""
    return unhex(sha2(text, 256))
