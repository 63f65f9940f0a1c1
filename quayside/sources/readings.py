"""Parse sensor readings into typed columns, from the raw feed and from the clean CSV exports used by the loads."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from quayside.functions.compare import first_matching_condition
from quayside.functions.dates import DAY_FIRST_FORMAT, parse_iso_date, parse_timestamp
from quayside.functions.numbers import is_finite, parse_double, to_int, to_rounded_int
from quayside.functions.text import equals_ignoring_case
from quayside.operators.costly import compute_once

INDOOR = "in"
OUTDOOR = "out"
BOTH_SIDES = (INDOOR, OUTDOOR)


def parse_probe_side() -> Column:
    """Normalize ``out_in`` to ``in`` or ``out``, ignoring case but not trimming. Other values become null."""
    return first_matching_condition(
        {side: equals_ignoring_case(col("out_in"), side) for side in BOTH_SIDES}
    )


def parse_readings(
    raw_df: DataFrame, layouts: Sequence[str] = (DAY_FIRST_FORMAT,)
) -> DataFrame:
    """Parse ``side``, ``noted_at``, ``noted_date`` and a finite ``temp`` for every raw row, using null if invalid.

    The original text is preserved in ``date_text`` and ``temp_text``.
    """
    parsed_df = compute_once(
        _rename_raw_columns(raw_df),
        noted_at=parse_timestamp(col("date_text"), *layouts),
        temp=parse_double("temp_text"),
    )
    return parsed_df.withColumns(
        {
            "side": parse_probe_side(),
            "noted_date": col("noted_at").cast("date"),
            "temp": when(is_finite("temp"), col("temp")),
        }
    )


def get_timestamped_readings(raw_df: DataFrame) -> DataFrame:
    """Return raw rows with a valid timestamp, parsed as ``noted_at`` and ``noted_date``. No other field is checked."""
    timestamped_df = compute_once(
        raw_df, noted_at=parse_timestamp(col("noted_date"), DAY_FIRST_FORMAT)
    ).where(col("noted_at").isNotNull())
    return timestamped_df.withColumn("noted_date", col("noted_at").cast("date"))


def get_valid_readings(
    raw_df: DataFrame,
    sides: Sequence[str] = (INDOOR,),
    layouts: Sequence[str] = (DAY_FIRST_FORMAT,),
) -> DataFrame:
    """Return typed readings from the given probe sides that have a valid timestamp and a finite temperature."""
    side_filter = reduce(
        or_, (equals_ignoring_case(col("out_in"), side) for side in sides)
    )
    return parse_readings(raw_df.where(side_filter), layouts).dropna(
        subset=["noted_at", "temp"]
    )


def room_readings(raw_df: DataFrame, sides: Sequence[str] = (INDOOR,)) -> DataFrame:
    """Return the valid readings with a non-null ``room_id``."""
    return get_valid_readings(raw_df.where(col("room_id").isNotNull()), sides)


def parse_exports(
    records: DataFrame, *, round_temp: bool = True, layouts: Sequence[str] = ()
) -> DataFrame:
    """Cast clean CSV records to the table's types (null if invalid) and add ``bad_date`` and ``bad_temp`` flags.

    A fractional temperature is rounded half away from zero, or flagged as bad if ``round_temp`` is false. Null
    inputs are not flagged. Dates must match ``yyyy-MM-dd`` or one of the additional formats in ``layouts``. The
    original text is preserved in ``date_text`` and ``temp_text``.
    """
    temp = (to_rounded_int if round_temp else to_int)("temp_text")
    date_text = col("date_text")
    date = coalesce(
        parse_iso_date(date_text),
        *(parse_timestamp(date_text, fmt).cast("date") for fmt in layouts),
    )
    typed_df = compute_once(_rename_raw_columns(records), noted_date=date, temp=temp)
    return typed_df.withColumns(
        {
            "bad_date": col("date_text").isNotNull() & col("noted_date").isNull(),
            "bad_temp": col("temp_text").isNotNull() & col("temp").isNull(),
        }
    )


def unusable_reason() -> Column:
    """Return the reason a typed export record cannot be loaded by id and date, or null if it can."""
    return first_matching_condition(
        {
            "null_id": col("id").isNull(),
            "bad_date": col("noted_date").isNull(),
            "bad_temp": col("bad_temp"),
        }
    )


def get_usable_exports(records: DataFrame) -> DataFrame:
    """Return typed export records with an id, a valid date and a null or parseable temperature."""
    return parse_exports(records.where(col("id").isNotNull())).where(
        unusable_reason().isNull()
    )


def restore_raw_text(typed_df: DataFrame) -> DataFrame:
    """Replace the parsed date and temperature with their original text."""
    return typed_df.withColumns(
        {"noted_date": col("date_text"), "temp": col("temp_text")}
    )


def _rename_raw_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"noted_date": "date_text", "temp": "temp_text"})
