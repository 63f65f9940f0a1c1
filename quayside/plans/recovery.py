"""Recover indoor readings that the cleaning step drops only because of formatting issues."""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, translate

from quayside.functions.dates import (
    DAY_FIRST_FORMAT,
    DAY_FIRST_DATE_FORMAT,
    ISO_DATE_FORMAT,
    ISO_TIMESTAMP_FORMAT,
    MONTH_FIRST_FORMAT,
)
from quayside.functions.text import strip
from quayside.operators.merge import get_rows_to_insert
from quayside.operators.quantiles import compute_clamp_bounds
from quayside.plans.cleaning import observe_drop_reasons, drop_reason
from quayside.plans.sandbox import create_sandbox_warehouse
from quayside.schemas import READINGS
from quayside.scratch import materialize, materialize_with_metrics
from quayside.sinks.warehouse import Table
from quayside.sources.readings import (
    restore_raw_text,
    parse_readings,
    get_valid_readings,
)
from quayside.sources.snapshot import read_snapshot

log = logging.getLogger(__name__)

FALLBACK_TIME_FORMATS = (
    ISO_TIMESTAMP_FORMAT,
    ISO_DATE_FORMAT,
    MONTH_FIRST_FORMAT,
    DAY_FIRST_DATE_FORMAT,
)
READINGS_WITH_LINE_ID = dataclasses.replace(
    READINGS, name="iot_temp_sourced", columns={**READINGS.columns, "line_id": "bigint"}
)


def recover_readings(
    raw_df: DataFrame, table: Table, time_formats: Sequence[str] = FALLBACK_TIME_FORMATS
) -> int:
    """Append the dropped rows that pass validation with lenient parsing, and return the inserted row count.

    Lenient parsing trims the ``out_in`` flag and accepts decimal commas and additional ``time_formats``.
    Temperatures are clamped to the bounds of the clean rows. Ids already in the table or among the clean rows are
    skipped, and the rest are deduplicated by keeping the first line. Drop reasons for unrecovered rows are logged.
    """
    clean_df = materialize(get_valid_readings(raw_df).select("id", "temp"))
    dropped_df = restore_raw_text(
        parse_readings(raw_df).where(drop_reason().isNotNull())
    ).select("line_id", *READINGS.columns)
    normalized_cols = {"out_in": strip("out_in"), "temp": translate("temp", ",", ".")}
    reparsed_df, drop_observation = observe_drop_reasons(
        parse_readings(
            dropped_df.withColumns(normalized_cols), [DAY_FIRST_FORMAT, *time_formats]
        )
    )
    valid_df = reparsed_df.where(drop_reason().isNull()).select(dropped_df.columns)
    recovered_df, metrics = materialize_with_metrics(valid_df, rows=count("*"))
    rounded_temp = F.round(
        compute_clamp_bounds(clean_df, "temp").clamp(col("temp"))
    ).try_cast("int")
    candidates_df = recovered_df.where(col("id").isNotNull()).withColumn(
        "temp", rounded_temp
    )
    new_readings_df = get_rows_to_insert(
        table.read(), candidates_df, READINGS.key, ["line_id"]
    )
    inserted_count = table.append(
        new_readings_df.join(clean_df.select("id").distinct(), "id", "left_anti")
    )
    log.info(
        "Recovered %d rows and inserted %d; still dropped: %s",
        metrics["rows"],
        inserted_count,
        drop_observation.get,
    )
    return inserted_count


def recover_dropped_readings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the snapshot's readings table plus the rows recovered from its raw feed, with their ``line_id``."""
    table = create_sandbox_warehouse(spark).table(READINGS_WITH_LINE_ID)
    table.replace(
        read_snapshot(spark, snapshot, "stored_readings").withColumn(
            "line_id", lit(None)
        )
    )
    recover_readings(read_snapshot(spark, snapshot, "raw_readings"), table)
    return table.read()
