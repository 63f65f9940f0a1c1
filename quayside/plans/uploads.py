"""Scan uploaded CSV files and load each one atomically and exactly once."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, lit, when

from quayside.operators.lookup import join_lookup
from quayside.operators.merge import get_rows_to_insert, get_max_surrogate_id
from quayside.plans.sandbox import create_sandbox_warehouse, sandbox
from quayside.schemas import READINGS, TableSpec
from quayside.scratch import materialize, materialize_with_metrics
from quayside.sinks.warehouse import LedgerEntries, Warehouse
from quayside.sources.landed_files import read_files
from quayside.sources.snapshot import read_bodies
from quayside.sources.uploads import (
    explode_file_records,
    parse_by_name,
    parse_by_position,
)

log = logging.getLogger(__name__)

REJECTED_FILES = TableSpec(
    "rejected_files",
    {"file_id": "bigint", "received_at": "timestamp_ntz", "reason": "string"},
)
FILE_LEDGER = TableSpec(
    "files",
    {
        "file_id": "bigint",
        "path": "string",
        "status": "string",
        "reason": "string",
        "records": "int",
    },
)


class UploadResult(NamedTuple):
    """Counts of new files, rejected files and inserted readings for one run."""

    files: int
    rejected: int
    inserted: int


def extract_accepted_records(parsed_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the records of accepted files, and overwrite ``rejected_files`` with the rest and their reasons."""
    parsed_df = materialize(parsed_df)
    rejected_table = warehouse.table(REJECTED_FILES)
    if rejected_count := rejected_table.replace(
        parsed_df.where(col("reason").isNotNull())
    ):
        log.warning("Rejected %d files; see %s", rejected_count, rejected_table.name)
    return explode_file_records(parsed_df)


def load_uploads(files_df: DataFrame, warehouse: Warehouse) -> UploadResult:
    """Append readings with new ids from files not yet in the ledger; only those files are parsed.

    Ledger entries (``loaded``, or ``rejected`` with a reason) are committed atomically with the readings.
    """
    table = warehouse.table(READINGS)
    processed_df = table.ledger(FILE_LEDGER).select(
        "file_id", lit(True).alias("recorded")
    )
    min_new_id = (
        files_df.join(processed_df, "file_id", "left_anti")
        .agg(F.min("file_id"))
        .first()[0]
    )
    if min_new_id is None:
        return UploadResult(0, 0, 0)
    # Ids increase with arrival, so this filter lets the scan skip old file bodies and shrinks the ledger to join.
    is_recent = col("file_id") >= min_new_id
    joined_df = join_lookup(
        files_df.where(is_recent), processed_df.where(is_recent), ["file_id"], "left"
    )
    parsed_df, metrics = materialize_with_metrics(
        parse_by_position(joined_df.where(col("recorded").isNull()), require_id=True),
        files=count("*"),
        rejected=count("reason"),
    )
    is_accepted = col("reason").isNull()
    entries_df = parsed_df.withColumns(
        {
            "path": col("path") if "path" in files_df.columns else lit(None),
            "status": when(is_accepted, "loaded").otherwise("rejected"),
            "records": array_size("records"),
        }
    )
    new_readings_df = get_rows_to_insert(
        table.read(),
        explode_file_records(parsed_df),
        READINGS.key,
        ["file_id", "record_no"],
    )
    result = UploadResult(
        metrics["files"],
        metrics["rejected"],
        table.append(new_readings_df, LedgerEntries(FILE_LEDGER, entries_df)),
    )
    log.info("Read %d new files, rejected %d, and inserted %d readings", *result)
    return result


def load_upload_folder(folder: str, warehouse: Warehouse) -> UploadResult:
    """Incrementally load the files in a folder, oldest first. Paths already in the ledger are never reloaded."""
    ledger_df = warehouse.table(READINGS).ledger(FILE_LEDGER)
    files_df = read_files(
        warehouse.spark,
        folder,
        "file_id",
        required=True,
        skip=ledger_df,
        after_id=get_max_surrogate_id(ledger_df, "file_id"),
    )
    return load_uploads(files_df, warehouse)


def scan_csv_by_name(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the records of the snapshot's uploads as strings, mapping columns by header name."""
    return extract_accepted_records(
        parse_by_name(read_bodies(spark, snapshot, "csv_files")),
        create_sandbox_warehouse(spark),
    )


def scan_csv_strict(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return typed records from the snapshot's uploads that have no invalid records, mapping columns by position."""
    return extract_accepted_records(
        parse_by_position(read_bodies(spark, snapshot, "csv_files")),
        create_sandbox_warehouse(spark),
    )


def load_uploaded_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the snapshot's uploads in a sandbox and return the resulting readings table."""
    warehouse = sandbox(spark, snapshot, READINGS)
    load_uploads(read_bodies(spark, snapshot, "csv_files"), warehouse)
    return warehouse.table(READINGS).read()
