"""Streaming jobs on the raw sensor feed. Their results do not depend on micro-batch boundaries.

No job uses a Spark event-time watermark. A watermark drops rows based on the latest event time seen, so a single
logger with its clock set in the future would cause all other rows to be dropped.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, greatest, struct, when
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.lookup import join_lookup
from quayside.operators.quantiles import Bounds
from quayside.operators.running import exclusive_running_max, with_window_columns
from quayside.operators.trailing import LOOKBACK_DAYS
from quayside.plans.cleaning import (
    nest_report,
    rank_days_from_counts,
    count_temperatures,
)
from quayside.plans.daily_summary import merge_statistics, compute_statistics
from quayside.schemas import RAW_READINGS, READINGS, TableSpec
from quayside.scratch import materialize_with_metrics, measure
from quayside.sinks.files import write_json_document
from quayside.sinks.warehouse import LedgerEntries, Warehouse
from quayside.sources.readings import (
    BOTH_SIDES,
    room_readings,
    get_timestamped_readings,
    get_valid_readings,
)
from quayside.streaming.feed import Feed

log = logging.getLogger(__name__)

CLEAN_READINGS = TableSpec(
    "clean_readings", {"line_id": "bigint", **READINGS.columns, "temp": "double"}
)
LATE_READINGS = TableSpec(
    "late_readings",
    {
        "line_id": "bigint",
        "id": "string",
        "room_id": "string",
        "noted_date": "date",
        "newest_date": "date",
        "days_behind": "int",
    },
)
ROOM_WATERMARKS = TableSpec(
    "room_progress", {"room_id": "string", "reached": "date"}, key=("room_id",)
)
PROBE_DAYS = TableSpec(
    "probe_days",
    {
        "room_id": "string",
        "side": "string",
        "noted_date": "date",
        "readings": "bigint",
        **dict.fromkeys(("sum_temp", "min_temp", "max_temp"), "double"),
    },
    key=("room_id", "side", "noted_date"),
)
DROPPED_LATE_COUNTS = TableSpec(
    "too_late",
    {name: PROBE_DAYS.columns[name] for name in (*PROBE_DAYS.key, "readings")},
)
LATEST_READINGS = TableSpec(
    "latest_readings",
    {
        "room_id": "string",
        "line_id": "bigint",
        "noted_at": "timestamp_ntz",
        "temp": "double",
        "readings": "bigint",
    },
    key=("room_id",),
)


def start_cleaning(feed: Feed, warehouse: Warehouse, bounds: Bounds) -> StreamingQuery:
    """Append valid readings to ``clean_readings``, clamped to fixed bounds (e.g. from historical data)."""
    table = warehouse.table(CLEAN_READINGS)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        if not table.has_tag(tag):
            table.append(batch_df, tag=tag)

    valid_df = get_valid_readings(feed.read(warehouse.spark, RAW_READINGS))
    return feed.start(
        valid_df.withColumn("temp", bounds.clamp(col("temp"))).select(
            *CLEAN_READINGS.columns
        ),
        process_batch,
    )


def start_extremes_report(
    spark: SparkSession, feed: Feed, report_path: str
) -> StreamingQuery:
    """Overwrite the hottest-and-coldest-days report after each micro-batch.

    A new reading can shift the clamping bounds and therefore every daily mean. The streaming state holds
    counts per date and temperature, so the report can be recomputed without rereading earlier input.
    """

    def process_batch(counts_df: DataFrame, tag: str) -> None:
        ranked_df, bounds = rank_days_from_counts(counts_df)
        write_json_document(nest_report(ranked_df, bounds=bounds), report_path)

    return feed.start(
        count_temperatures(get_valid_readings(feed.read(spark, RAW_READINGS))),
        process_batch,
        "complete",
    )


def start_late_watch(
    feed: Feed, warehouse: Warehouse, days: int = LOOKBACK_DAYS
) -> StreamingQuery:
    """Append readings dated more than ``days`` before their room's high-water mark to ``late_readings``.

    The feed must arrive in ``line_id`` order. Each room's high-water mark (the latest date seen so far) is stored
    in a table because per-key streaming state would route all of a hot key's readings through a single task.
    """
    table = warehouse.table(LATE_READINGS)
    watermark_table = warehouse.table(ROOM_WATERMARKS)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        readings_df, size, _ = measure(
            join_lookup(batch_df, watermark_table.read(), ["room_id"], "left")
        )
        date = col("noted_date")
        late_df = (
            with_window_columns(
                readings_df,
                ["room_id"],
                ["line_id"],
                size,
                newest_date=exclusive_running_max(date),
            )
            .withColumn("newest_date", greatest("newest_date", "reached"))
            .withColumn("days_behind", datediff("newest_date", date))
            .where(col("days_behind") > days)
        )
        if not table.has_tag(tag):
            log.info("Found %d late readings", table.append(late_df, tag=tag))
        # Advance the high-water marks only after the late readings are written. The merge is idempotent.
        newer_df = readings_df.where(col("reached").isNull() | (date > col("reached")))
        watermark_table.merge(
            newer_df.groupBy("room_id").agg(F.max(date).alias("reached"))
        )

    timestamped_df = get_timestamped_readings(
        feed.read(warehouse.spark, RAW_READINGS).where(col("room_id").isNotNull())
    )
    return feed.start(
        timestamped_df.select("line_id", "id", "room_id", "noted_date"), process_batch
    )


def start_daily_statistics(
    feed: Feed, warehouse: Warehouse, days: int = LOOKBACK_DAYS
) -> StreamingQuery:
    """Incrementally update the daily statistics in ``probe_days``.

    Readings received more than ``days`` after their date are dropped and only counted in the table's ledger.
    The table itself holds the state, so past days do not accumulate in executor memory.
    """
    table = warehouse.table(PROBE_DAYS)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        if table.has_tag(tag):
            return
        is_late = col("late")
        stats_df, metrics = materialize_with_metrics(
            compute_statistics(batch_df, [*PROBE_DAYS.key, "late"]),
            dropped=F.sum(when(is_late, col("readings"))),
        )
        updated_df = merge_statistics(
            stats_df.where(~is_late), table.read(), PROBE_DAYS.key
        )
        table.merge(
            updated_df, LedgerEntries(DROPPED_LATE_COUNTS, stats_df.where(is_late)), tag
        )
        log.info("Dropped %d readings as too late", metrics["dropped"] or 0)

    valid_df = room_readings(feed.read(warehouse.spark, RAW_READINGS), BOTH_SIDES)
    delay_days = datediff(col("received_at").cast("date"), "noted_date")
    return feed.start(
        valid_df.select(*PROBE_DAYS.key, "temp", (delay_days > days).alias("late")),
        process_batch,
    )


def daily_statistics(warehouse: Warehouse) -> DataFrame:
    """Return the current count, mean, minimum and maximum per room, probe and date."""
    mean = (col("sum_temp") / col("readings")).alias("mean_temp")
    return (
        warehouse.table(PROBE_DAYS)
        .read()
        .select(*PROBE_DAYS.key, "readings", mean, "min_temp", "max_temp")
    )


def start_room_status(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Upsert each room's latest indoor reading and reading count into ``latest_readings``.

    The streaming state is one row per room. Each micro-batch contains cumulative totals, so the merge is idempotent.
    """
    table = warehouse.table(LATEST_READINGS)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        table.merge(batch_df)

    latest_df = (
        room_readings(feed.read(warehouse.spark, RAW_READINGS))
        .groupBy("room_id")
        .agg(
            F.max(struct("noted_at", "line_id", "temp")).alias("latest"),
            count("*").alias("readings"),
        )
    )
    return feed.start(
        latest_df.select("room_id", "latest.*", "readings"), process_batch, "update"
    )


def room_status(warehouse: Warehouse, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Return each room's latest reading, flagged ``quiet`` if more than ``days`` older than the latest overall."""
    latest_df = warehouse.table(LATEST_READINGS).read()
    date = col("noted_at").cast("date")
    return latest_df.withColumn(
        "quiet", datediff(latest_df.select(F.max(date)).scalar(), date) > days
    )
