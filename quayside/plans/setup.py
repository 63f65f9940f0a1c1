"""Initialize the staging namespace and seed its tables with rows from an existing warehouse."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from quayside.operators.constraints import validate_constraints
from quayside.plans.sandbox import create_sandbox_warehouse
from quayside.plans.side_by_side import run_concurrently
from quayside.schemas import STAGING_TABLES, TableSpec
from quayside.sinks.warehouse import Table, Warehouse
from quayside.sources.snapshot import STORED_TABLE_NAMES, read_snapshot

log = logging.getLogger(__name__)


def initialize_tables(
    warehouse: Warehouse, seed_data: Mapping[TableSpec, DataFrame] | None = None
) -> dict[str, int]:
    """Create the four staging tables if they do not exist, and populate never-loaded ones from ``seed_data``.

    Rows are validated for required columns and unique keys before they are written. Tables that have already
    been loaded are skipped, so the call is idempotent and an interrupted run can be resumed. Returns the number
    of rows seeded per table.
    """
    tables = [warehouse.table(spec) for spec in STAGING_TABLES]
    seed_tasks = {
        table.spec.name: partial(_seed_table, table, seed_data[table.spec])
        for table in tables
        if seed_data and table.spec in seed_data and not table.loads()
    }
    return run_concurrently(warehouse.spark, seed_tasks)


def stored_tables(spark: SparkSession, snapshot: str) -> dict[TableSpec, DataFrame]:
    """Read a snapshot's four stored tables as seed data for ``initialize_tables``."""
    return {
        spec: read_snapshot(spark, snapshot, name)
        for spec, name in STORED_TABLE_NAMES.items()
    }


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return the column names, row count and null value count of each staging table as seen from SQL."""

    def describe_table(spec: TableSpec) -> DataFrame:
        view_df = warehouse.spark.table(warehouse.table(spec).name)
        return view_df.agg(
            lit(spec.name).alias("table_name"),
            lit(view_df.columns).alias("column_names"),
            count("*").alias("row_count"),
            sum(count("*") - count(view_df[name]) for name in view_df.columns).alias(
                "null_cells"
            ),
        )

    return reduce(DataFrame.unionByName, map(describe_table, STAGING_TABLES))


def create_staging_tables(spark: SparkSession, snapshot: str) -> DataFrame:
    """Initialize the four tables from the snapshot twice, to exercise idempotency, and return their summary."""
    warehouse = create_sandbox_warehouse(spark)
    seed_data = stored_tables(spark, snapshot)
    initialize_tables(warehouse, seed_data)
    initialize_tables(warehouse, seed_data)
    return describe_tables(warehouse)


def _seed_table(table: Table, rows: DataFrame) -> int:
    validate_constraints(rows, table.spec)
    row_count = table.replace(rows)
    log.info("Took over %d rows into %s", row_count, table.name)
    return row_count
