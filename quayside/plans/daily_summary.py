"""Incrementally maintain a summary of the readings table per room and day.

Each refresh is tagged with the id of the last readings load it processed. This watermark ensures that no load is
counted twice, even if a run is interrupted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, struct

from quayside.operators.merge import get_rows_to_insert
from quayside.operators.trailing import trailing_window
from quayside.plans.sandbox import sandbox
from quayside.schemas import READINGS, TableSpec
from quayside.sinks.warehouse import APPEND, COMPACT, Warehouse
from quayside.sources.readings import get_usable_exports
from quayside.sources.snapshot import read_snapshot

DAILY_SUMMARY = TableSpec(
    "room_days",
    {
        "room_id": "string",
        "noted_date": "date",
        "readings": "bigint",
        "min_temp": "int",
        "max_temp": "int",
        "sum_temp": "bigint",
        "as_of_load": "bigint",
    },
    key=("room_id", "noted_date"),
)


def compute_statistics(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, min, max and sum of ``temp`` per group, all of which can be updated incrementally."""
    return readings.groupBy(*keys).agg(
        count("*").alias("readings"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.sum("temp").alias("sum_temp"),
    )


def merge_statistics(
    delta_stats: DataFrame, stored_stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Combine new and stored statistics, returning only the groups that have new readings."""
    old_stats = stored_stats.select(
        *keys, struct("readings", "min_temp", "max_temp", "sum_temp").alias("old")
    )
    merged_cols = {
        "readings": col("readings") + coalesce("old.readings", lit(0)),
        "min_temp": least("min_temp", "old.min_temp"),
        "max_temp": greatest("max_temp", "old.max_temp"),
        "sum_temp": col("sum_temp") + coalesce("old.sum_temp", lit(0)),
    }
    return (
        delta_stats.join(old_stats, list(keys), "left")
        .withColumns(merged_cols)
        .drop("old")
    )


def room_days(readings: DataFrame) -> DataFrame:
    """Compute statistics per room and date, ignoring readings with a null room, date or temperature."""
    return compute_statistics(
        readings.dropna(subset=["room_id", "noted_date", "temp"]), DAILY_SUMMARY.key
    )


def refresh_summary(warehouse: Warehouse) -> int:
    """Bring the summary up to date and return the number of groups written.

    Appended readings are merged into their groups, leaving other groups unchanged. A merge or replace load
    triggers a full rebuild, because a minimum cannot be updated incrementally when rows change or are removed.
    """
    readings = warehouse.table(READINGS)
    summary = warehouse.table(DAILY_SUMMARY)
    watermark = max((int(load.tag) for load in summary.loads() if load.tag), default=0)
    pending_loads = [
        load for load in readings.loads(after=watermark) if load.mode != COMPACT
    ]
    if not pending_loads:
        return 0
    latest_load_id = pending_loads[-1].load_id
    if any(load.mode != APPEND for load in pending_loads):
        stats = room_days(readings.read(as_of=latest_load_id))
        write = summary.replace
    else:
        delta_stats = room_days(readings.written_by(pending_loads))
        stats = merge_statistics(delta_stats, summary.read(), DAILY_SUMMARY.key)
        write = summary.merge
    return write(
        stats.withColumn("as_of_load", lit(latest_load_id)), tag=str(latest_load_id)
    )


def refresh_daily_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Append the snapshot's most recent exported days to its readings table and return the refreshed summary."""
    warehouse = sandbox(spark, snapshot, READINGS)
    readings = warehouse.table(READINGS)
    refresh_summary(warehouse)
    previous_load_id = readings.loads()[-1].load_id
    usable_exports = get_usable_exports(
        read_snapshot(spark, snapshot, "export_rows")
    ).select("line_id", *READINGS.columns)
    readings.append(
        get_rows_to_insert(
            readings.read(),
            trailing_window(usable_exports, "noted_date"),
            READINGS.key,
            ["line_id"],
        )
    )
    refresh_summary(warehouse)
    summary = warehouse.table(DAILY_SUMMARY).read()
    derived_cols = {
        "mean_temp": col("sum_temp") / col("readings"),
        "refreshed": col("as_of_load") > previous_load_id,
    }
    return summary.withColumns(derived_cols).drop("sum_temp", "as_of_load")
