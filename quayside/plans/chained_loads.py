"""Clean and load readings in a single run.

The raw feed contains duplicate and null ids, which would make the full or incremental load reject the clean CSV.
These jobs quarantine such records instead. The clean CSV is the checkpoint between the two stages and is marked
with a digest of its source rows and cleaning config. A restart with the same inputs skips straight to the load,
unless that load has already been committed.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, date_sub, isnull, when, xxhash64

from quayside.functions.compare import first_matching_condition
from quayside.operators.lookup import join_lookup
from quayside.operators.merge import get_rows_to_insert
from quayside.operators.trailing import LOOKBACK_DAYS, trailing_window
from quayside.plans.cleaning import (
    DEFAULT_CLEANING_CONFIG,
    Rules,
    clean,
    write_clean_csv,
)
from quayside.plans.incremental_load import AppendResult
from quayside.plans.sandbox import create_sandbox_warehouse, sandbox
from quayside.schemas import READING_HEADER, READINGS, TableSpec
from quayside.scratch import materialize, materialize_with_metrics, new_scratch_path
from quayside.sinks.files import add_output_marker, read_output_markers
from quayside.sinks.warehouse import Warehouse
from quayside.sources.csv_folders import read_by_name
from quayside.sources.readings import parse_exports
from quayside.sources.snapshot import read_snapshot

log = logging.getLogger(__name__)

UNKEYED_READINGS = TableSpec(
    "unkeyed_readings", {"line_id": "bigint", "reason": "string", **READINGS.columns}
)


def clean_and_replace(
    raw_df: DataFrame,
    clean_csv: str,
    warehouse: Warehouse,
    config: Rules = DEFAULT_CLEANING_CONFIG,
) -> int:
    """Rebuild the readings table from the first clean record for each id and return its row count."""
    records = materialize(_get_clean_records(raw_df, clean_csv, config))
    duplicate_ids = (
        records.where(col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("line_id").alias("first_line_id"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    reason = first_matching_condition(
        {
            "null_id": col("id").isNull(),
            "duplicate_id": col("line_id") != col("first_line_id"),
        }
    )
    flagged_records = join_lookup(records, duplicate_ids, ["id"], "left")
    _quarantine_records(flagged_records, reason, warehouse)
    row_count = warehouse.table(READINGS).replace(
        flagged_records.where(reason.isNull())
    )
    add_output_marker(raw_df.sparkSession, clean_csv, "loaded")
    log.info("The readings table now holds %d rows", row_count)
    return row_count


def clean_and_append(
    raw_df: DataFrame,
    clean_csv: str,
    warehouse: Warehouse,
    config: Rules = DEFAULT_CLEANING_CONFIG,
    days: int = LOOKBACK_DAYS,
) -> AppendResult:
    """Append the clean records in the lookback window whose ids are not yet in the readings table."""
    table = warehouse.table(READINGS)
    recent_records, metrics = materialize_with_metrics(
        trailing_window(
            materialize(_get_clean_records(raw_df, clean_csv, config)),
            "noted_date",
            days,
        ),
        offered=count("id"),
        cutoff=date_sub(F.max("noted_date"), days),
    )
    _quarantine_records(recent_records, when(col("id").isNull(), "null_id"), warehouse)
    inserted_count = table.append(
        get_rows_to_insert(
            table.read(), recent_records.dropna(subset="id"), READINGS.key, ["line_id"]
        )
    )
    add_output_marker(raw_df.sparkSession, clean_csv, "loaded")
    log.info(
        "Offered %d rows; %d were new to %s",
        metrics["offered"],
        inserted_count,
        table.name,
    )
    return AppendResult(metrics["cutoff"], metrics["offered"], inserted_count)


def clean_then_load_full(spark: SparkSession, snapshot: str) -> DataFrame:
    """Clean the snapshot's raw feed, run a full load and return the readings table."""
    warehouse = create_sandbox_warehouse(spark)
    clean_and_replace(
        read_snapshot(spark, snapshot, "raw_readings"),
        new_scratch_path(spark, "clean-csv"),
        warehouse,
    )
    return warehouse.table(READINGS).read()


def clean_then_load_incremental(spark: SparkSession, snapshot: str) -> DataFrame:
    """Clean the snapshot's raw feed, append its most recent days and return the readings table."""
    warehouse = sandbox(spark, snapshot, READINGS)
    clean_and_append(
        read_snapshot(spark, snapshot, "raw_readings"),
        new_scratch_path(spark, "clean-csv"),
        warehouse,
    )
    return warehouse.table(READINGS).read()


def _get_clean_records(raw_df: DataFrame, clean_csv: str, config: Rules) -> DataFrame:
    spark = raw_df.sparkSession
    digest_aggs = [
        count("*").alias("rows"),
        bit_xor(xxhash64("line_id", *_null_safe_fields())).alias("checksum"),
    ]

    def compute_digest(metrics: dict) -> str:
        return hashlib.sha256(
            repr((metrics["rows"], metrics["checksum"], config)).encode()
        ).hexdigest()

    markers = read_output_markers(spark, clean_csv)
    if (
        len(markers) == 1
        and compute_digest(raw_df.agg(*digest_aggs).first().asDict()) in markers
    ):
        log.info("Reusing the clean CSV at %s", clean_csv)
    else:
        observation = Observation()
        write_clean_csv(
            clean(raw_df.observe(observation, *digest_aggs), config).rows, clean_csv
        )
        add_output_marker(spark, clean_csv, compute_digest(observation.get))
    return parse_exports(read_by_name(spark, clean_csv)).select(
        "line_id", *READINGS.columns
    )


def _null_safe_fields() -> list[Column]:
    # xxhash64 skips nulls, so pair each column with a null flag to distinguish which column is null.
    return [expr for name in READING_HEADER for expr in (col(name), isnull(name))]


def _quarantine_records(
    records: DataFrame, reason: Column, warehouse: Warehouse
) -> None:
    rejected_records = records.where(reason.isNotNull()).withColumn("reason", reason)
    log.info(
        "Set %d records aside",
        warehouse.table(UNKEYED_READINGS).replace(rejected_records),
    )
