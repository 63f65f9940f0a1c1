"""Incremental load: append the most recent days of a clean CSV, skipping ids that already exist.

A run's candidates are the records dated at most five days before the latest valid date in its input. The first
candidate for each new id is inserted, and existing rows are never updated. A candidate with a null id or an
unparseable temperature fails the run. Ids are matched against the whole table, not just the lookback window,
because a reading may be stored under an older date.
"""

from __future__ import annotations

import dataclasses
import datetime
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, lit, when

from quayside.functions.compare import first_matching_condition
from quayside.operators.constraints import raise_on_violations
from quayside.operators.lookup import join_lookup
from quayside.operators.merge import get_rows_to_insert
from quayside.operators.trailing import LOOKBACK_DAYS
from quayside.plans.backlog import get_pending_rows, with_load_counts
from quayside.plans.sandbox import create_sandbox_warehouse, sandbox
from quayside.schemas import READINGS, TableSpec
from quayside.scratch import materialize
from quayside.sinks.warehouse import LedgerEntries, Table, Warehouse
from quayside.sources.csv_folders import READINGS_CSV, CsvDialect, read_by_name
from quayside.sources.readings import parse_exports
from quayside.sources.snapshot import read_snapshot

log = logging.getLogger(__name__)

EXPORT_LEDGER = TableSpec(
    "exports",
    {
        "export_id": "bigint",
        "status": "string",
        "cutoff": "date",
        **dict.fromkeys(
            ("rows_read", "bad_dates", "offered", "inserted", "rows_after"), "bigint"
        ),
    },
)
READINGS_WITH_EXPORT_ID = dataclasses.replace(
    READINGS,
    name="iot_temp_traced",
    columns={**READINGS.columns, "export_id": "bigint"},
)


class AppendResult(NamedTuple):
    """A run's lookback window start date, candidate count (including skipped records) and inserted count."""

    cutoff: datetime.date | None
    offered: int
    inserted: int


def run_incremental_load(
    clean_csv: str,
    warehouse: Warehouse,
    days: int = LOOKBACK_DAYS,
    dialect: CsvDialect = READINGS_CSV,
    layouts: Sequence[str] = (),
) -> AppendResult:
    """Append the most recent days of one CSV, or raise ``LoadRejected``.

    The file is read once, with columns mapped by header name. Dates must match ``yyyy-MM-dd`` or one of the
    additional formats in ``layouts``. Records without a valid date are dropped with a warning.
    """
    table = warehouse.table(READINGS)
    records_df = parse_exports(
        read_by_name(warehouse.spark, clean_csv, dialect), layouts=layouts
    )
    parsed_df = materialize(records_df.select("line_id", *READINGS.columns, "bad_temp"))
    run = plan_runs(parsed_df.withColumn("export_id", lit(0)), days).first()
    if run and run["bad_dates"]:
        log.warning(
            "Dropped %d of %d records because their date cannot be read",
            run["bad_dates"],
            run["rows_read"],
        )
    if run is None or run["status"] == "empty":
        return AppendResult(None, 0, 0)
    raise_on_violations(
        READINGS, {violation: run[violation] for violation in ("null_id", "bad_temp")}
    )
    candidates_df = parsed_df.where(col("noted_date") >= run["cutoff"]).select(
        "line_id", *READINGS.columns
    )
    inserted_count = table.append(
        get_rows_to_insert(table.read(), candidates_df, READINGS.key, ["line_id"])
    )
    log.info(
        "Offered %d rows from %s on; %d were new to %s",
        run["offered"],
        run["cutoff"],
        inserted_count,
        table.name,
    )
    return AppendResult(run["cutoff"], run["offered"], inserted_count)


def plan_runs(parsed_df: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Return one row per ``export_id`` with its cutoff date, row counts, violation counts and load status."""
    daily_df = parsed_df.groupBy("export_id", "noted_date").agg(
        count("*").alias("offered"),
        count_if(col("id").isNull()).alias("null_id"),
        count_if("bad_temp").alias("bad_temp"),
    )
    date = col("noted_date")
    # Each window partition has only one row per calendar day, regardless of export size.
    with_cutoff_df = daily_df.withColumn(
        "cutoff", date_sub(F.max(date).over(Window.partitionBy("export_id")), days)
    )
    lookback_cols = ("offered", "null_id", "bad_temp")
    runs_df = with_cutoff_df.groupBy("export_id", "cutoff").agg(
        F.sum("offered").alias("rows_read"),
        F.sum(when(date.isNull(), col("offered")).otherwise(0)).alias("bad_dates"),
        *(
            F.sum(when(date >= col("cutoff"), col(name)).otherwise(0)).alias(name)
            for name in lookback_cols
        ),
    )
    status = first_matching_condition(
        {
            "empty": col("cutoff").isNull(),
            "rejected": col("null_id") + col("bad_temp") > 0,
            "loaded": lit(True),
        }
    )
    return runs_df.withColumn("status", status)


def replay_exports(
    exports_df: DataFrame, table: Table, days: int = LOOKBACK_DAYS
) -> int:
    """Load a series of exports in a single pass, as if run one by one, and return the inserted row count.

    Each reading is attributed to the first accepted run in which it is a candidate, so the runs need not
    execute sequentially.
    """
    parsed_df = parse_exports(exports_df)
    return table.append(
        _get_rows_to_insert(parsed_df, plan_runs(parsed_df, days), table.read())
    )


def load_pending_exports(
    exports_df: DataFrame,
    table: Table,
    days: int = LOOKBACK_DAYS,
    *,
    at_most: int | None = None,
) -> int:
    """Load the oldest exports not yet in the table's ledger and return the number processed.

    Readings and ledger entries are committed atomically, so an interruption neither loses nor duplicates data.
    ``at_most`` limits the number of exports per call; the next call resumes from the ledger.
    """
    stored_df = table.read()
    ledger_df = table.ledger(EXPORT_LEDGER)
    pending_df, export_count = get_pending_rows(
        exports_df, ledger_df, "export_id", "line_id", at_most
    )
    if not export_count:
        return 0
    parsed_df = parse_exports(pending_df)
    runs_df = materialize(plan_runs(parsed_df, days))
    new_readings_df = materialize(_get_rows_to_insert(parsed_df, runs_df, stored_df))
    entries_df = with_load_counts(
        runs_df, "export_id", export_count, new_readings_df, stored_df.count()
    )
    inserted_count = table.append(
        new_readings_df, LedgerEntries(EXPORT_LEDGER, entries_df)
    )
    log.info(
        "Ran %d exports, which added %d rows to %s",
        export_count,
        inserted_count,
        table.name,
    )
    return export_count


def replay_incremental_loads(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay the snapshot's exports and return the readings table with each row's source ``export_id``."""
    table = create_sandbox_warehouse(spark).table(READINGS_WITH_EXPORT_ID)
    table.replace(
        read_snapshot(spark, snapshot, "stored_readings").withColumn(
            "export_id", lit(None)
        )
    )
    replay_exports(read_snapshot(spark, snapshot, "export_rows"), table)
    return table.read()


def resume_incremental_loads(
    spark: SparkSession, snapshot: str, pause_after: int = 5
) -> DataFrame:
    """Load all of the snapshot's exports, pausing and resuming once, and return the ledger."""
    table = sandbox(spark, snapshot, READINGS).table(READINGS)
    exports_df = read_snapshot(spark, snapshot, "export_rows")
    load_pending_exports(exports_df, table, at_most=pause_after)
    load_pending_exports(exports_df, table)
    return table.ledger(EXPORT_LEDGER)


def _get_rows_to_insert(
    parsed_df: DataFrame, runs_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    accepted_runs_df = runs_df.where(col("status") == "loaded").select(
        "export_id", "cutoff"
    )
    records_df = parsed_df.select("export_id", "line_id", *READINGS.columns)
    candidates_df = join_lookup(records_df, accepted_runs_df, ["export_id"]).where(
        col("noted_date") >= col("cutoff")
    )
    return get_rows_to_insert(
        stored_df, candidates_df.drop("cutoff"), READINGS.key, ["export_id", "line_id"]
    )
