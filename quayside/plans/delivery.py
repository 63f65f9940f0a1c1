"""Sync the staging tables to a relational warehouse over JDBC."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.dedup import keep_last
from quayside.plans.corrections import reload_recent_days
from quayside.plans.sandbox import sandbox
from quayside.schemas import READINGS
from quayside.sinks.jdbc import (
    Database,
    deliver,
    deliver_changes,
    delivered_load,
    embedded_database,
    read_back,
)
from quayside.sinks.warehouse import COMPACT, REPLACE, Table
from quayside.sources.snapshot import read_snapshot

log = logging.getLogger(__name__)

JDBC_URL_KEY = "spark.quayside.jdbcUrl"


def sync_table(table: Table, database: Database) -> int:
    """Atomically sync a table to the database and return the number of rows sent.

    The database records the last synced load. If all later loads are appends or merges, only their rows are sent.
    """
    synced_load_id = delivered_load(table.spark, table.spec, database)
    pending_loads = [
        load for load in table.loads(after=synced_load_id) if load.mode != COMPACT
    ]
    if not pending_loads:
        return 0
    latest_load_id = pending_loads[-1].load_id
    source_df = table.read(as_of=latest_load_id)
    if not synced_load_id or any(load.mode == REPLACE for load in pending_loads):
        sent_count = deliver(source_df, table.spec, database, latest_load_id)
    else:
        changes = keep_last(
            table.written_by(pending_loads), table.spec.key, ["load_id"]
        )
        sent_count = deliver_changes(
            changes, table.spec, database, latest_load_id, source_df.count()
        )
    log.info("Sent %d rows of %s to the warehouse", sent_count, table.name)
    return sent_count


def get_session_database(spark: SparkSession) -> Database:
    """Return the database at ``spark.quayside.jdbcUrl``, or a new embedded database for a trial run if unset."""
    url = spark.conf.get(JDBC_URL_KEY, None)
    return Database(url) if url else embedded_database(spark)


def deliver_to_warehouse(
    spark: SparkSession, snapshot: str, database: Database | None = None
) -> DataFrame:
    """Write the snapshot's readings table to a database and read it back."""
    database = database or get_session_database(spark)
    sent_count = deliver(
        read_snapshot(spark, snapshot, "stored_readings"), READINGS, database
    )
    log.info("The warehouse holds all %d rows that were sent", sent_count)
    return read_back(spark, READINGS, database)


def sync_warehouse_changes(
    spark: SparkSession, snapshot: str, database: Database | None = None
) -> DataFrame:
    """Run an initial sync, reload the most recent days, sync the changes and return the database's readings."""
    database = database or get_session_database(spark)
    warehouse = sandbox(spark, snapshot, READINGS)
    sync_table(warehouse.table(READINGS), database)
    reload_recent_days(read_snapshot(spark, snapshot, "export_rows"), warehouse)
    sync_table(warehouse.table(READINGS), database)
    return read_back(spark, READINGS, database)
