"""Sandbox warehouses for running a load against a snapshot without modifying it."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import SparkSession

from quayside.plans.side_by_side import run_concurrently
from quayside.schemas import TableSpec
from quayside.scratch import get_shared_folder
from quayside.sinks.warehouse import Warehouse
from quayside.sources.snapshot import STORED_TABLE_NAMES, read_snapshot


def create_sandbox_warehouse(spark: SparkSession) -> Warehouse:
    """Create a warehouse with a unique namespace in the shared scratch folder."""
    return Warehouse(spark, get_shared_folder(spark), f"staging_{uuid.uuid4().hex}")


def sandbox(spark: SparkSession, snapshot: str, *specs: TableSpec) -> Warehouse:
    """Create a sandbox warehouse seeded with copies of the given tables from the snapshot."""
    warehouse = create_sandbox_warehouse(spark)
    copy_tasks = {
        spec.name: partial(
            warehouse.table(spec).replace,
            read_snapshot(spark, snapshot, STORED_TABLE_NAMES[spec]),
        )
        for spec in specs
    }
    run_concurrently(spark, copy_tasks)
    return warehouse
