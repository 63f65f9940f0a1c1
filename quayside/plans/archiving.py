"""Keep the readings table small by moving readings past the retention period to an archive table."""

from __future__ import annotations

import dataclasses
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, trunc

from quayside.operators.lookup import join_null_safe
from quayside.plans.sandbox import sandbox
from quayside.schemas import READINGS
from quayside.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

RETENTION_DAYS = 60
# The archive has no unique key: if an id is reloaded with different values and archived again, both versions are kept.
ARCHIVED_READINGS = dataclasses.replace(
    READINGS,
    name="iot_temp_archive",
    columns={**READINGS.columns, "archive_month": "date"},
    key=(),
)


def archive_readings(warehouse: Warehouse, retention_days: int = RETENTION_DAYS) -> int:
    """Archive readings dated more than ``retention_days`` before the latest one, and return the number moved.

    Rows not yet in the archive are appended sorted by month, so a scan for one month can skip the other files.
    Only rows that are then read back from the archive are deleted from the live table. A failure between the
    two steps loses no data, and the next run completes the move.
    """
    live_table = warehouse.table(READINGS)
    archive_table = warehouse.table(ARCHIVED_READINGS)
    live_df = live_table.read()
    noted_date = col("noted_date")
    columns = list(READINGS.columns)
    min_date, cutoff_date = live_df.agg(
        F.min(noted_date), date_sub(F.max(noted_date), retention_days)
    ).first()
    if min_date is None or min_date >= cutoff_date:
        return 0
    expired_df = live_df.where(noted_date < cutoff_date)

    def read_archived() -> DataFrame:
        return archive_table.read().where(noted_date >= min_date).select(columns)

    unarchived_df = join_null_safe(
        expired_df, read_archived(), columns, "left_anti"
    ).withColumn("archive_month", trunc(noted_date, "month"))
    archive_table.append(unarchived_df.orderBy("archive_month", "id"))
    moved_count = live_table.merge(
        expired_df.limit(0),
        delete=join_null_safe(expired_df, read_archived(), columns, "left_semi"),
    )
    log.info(
        "Moved %d readings from before %s to %s",
        moved_count,
        cutoff_date,
        archive_table.name,
    )
    return moved_count


def archive_old_readings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Apply the 60-day retention to the snapshot and return every reading, labelled live or archive in ``place``."""
    warehouse = sandbox(spark, snapshot, READINGS)
    archive_readings(warehouse)
    live_df = warehouse.table(READINGS).read().withColumn("place", lit("live"))
    archived_df = (
        warehouse.table(ARCHIVED_READINGS).read().withColumn("place", lit("archive"))
    )
    return live_df.unionByName(archived_df, allowMissingColumns=True)
