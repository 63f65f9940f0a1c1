"""Strict, time-zone-independent parsing of dates and timestamps."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    substring_index,
    try_make_timestamp_ntz,
    when,
)

DAY_FIRST_FORMAT = "d-M-yyyy H:mm"
MONTH_FIRST_FORMAT = "M-d-yyyy H:mm"
DAY_FIRST_DATE_FORMAT = "d-M-yyyy"
ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_DATE_FORMAT = "yyyy-MM-dd"

_FORMAT_FIELD_PATTERN = re.compile(r"yyyy|MM?|dd?|HH?|mm?|ss?")
_FORMAT_PATTERN = re.compile(
    rf"(?:{_FORMAT_FIELD_PATTERN.pattern})(?:[-/.,:_ T]+(?:{_FORMAT_FIELD_PATTERN.pattern}))+"
)


def parse_timestamp(text: Column, *formats: str) -> Column:
    """Parse untrimmed text as ``timestamp_ntz`` with the first format that gives a valid time, or return null.

    A format consists of ``yyyy``, ``M``, ``d`` and optionally ``H``, ``m`` and ``s``, with separators between
    them. A single letter matches one or two digits, a doubled letter exactly two. ``try_to_timestamp`` is not used
    because it converts through the session time zone, which shifts times that fall in a daylight saving gap.
    """
    return coalesce(*(_parse_with_format(text, fmt) for fmt in formats))


def parse_iso_date(text: Column) -> Column:
    """Parse text as a date, or return null unless it is a valid date in exactly ``yyyy-MM-dd`` format."""
    return when(text.rlike(_format_to_regex(ISO_DATE_FORMAT)), text.try_cast("date"))


def minutes_between(start: Column, end: Column) -> Column:
    """Return the number of whole wall-clock minutes between two ``timestamp_ntz`` values."""
    return (end - start).cast("interval minute").cast("long")


def _parse_with_format(text: Column, fmt: str) -> Column:
    fields = {field[0][0]: field for field in _FORMAT_FIELD_PATTERN.finditer(fmt)}
    if not _FORMAT_PATTERN.fullmatch(fmt) or not set("yMd") <= set(fields):
        raise ValueError(
            f"A time layout needs yyyy, M and d, and a separator between any two fields: {fmt!r}"
        )

    def extract_field(field: re.Match) -> Column:
        # Splitting on the separators is twice as fast as using regex capture groups.
        prefix = fmt[: field.start()]
        suffix = fmt[field.end() :]
        digits = text
        if suffix:
            digits = substring_index(digits, suffix[0], prefix.count(suffix[0]) + 1)
        if prefix:
            digits = substring_index(digits, prefix[-1], -1)
        return digits.try_cast("int")

    parts = (
        extract_field(fields[letter]) if letter in fields else lit(0)
        for letter in "yMdHms"
    )
    return when(text.rlike(_format_to_regex(fmt)), try_make_timestamp_ntz(*parts))


def _format_to_regex(fmt: str) -> str:
    def field_to_regex(field: re.Match) -> str:
        # Spark would accept the year 0, and roll second 60 over into the next minute.
        negative_lookahead = {"y": "(?!0000)", "s": "(?!60)"}.get(field[0][0], "")
        return negative_lookahead + (
            r"\d\d?" if len(field[0]) == 1 else r"\d" * len(field[0])
        )

    return rf"\A{_FORMAT_FIELD_PATTERN.sub(field_to_regex, re.escape(fmt))}\z"
