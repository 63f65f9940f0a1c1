"""Load JSON and XML documents: upsert pets and foods, and replace the daily values.

Every load takes rows of ``doc_id``, ``received_at`` and ``body``. Later documents take precedence, and
``loaded_at`` is the document's arrival time rather than the wall-clock time, so reruns are idempotent. A missing
document is not an error. An invalid document is skipped and recorded in ``<table>_rejects``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import cache, partial
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, struct, to_json, when

from quayside.operators.merge import get_max_surrogate_id, plan_upsert
from quayside.plans.sandbox import sandbox
from quayside.plans.side_by_side import run_concurrently
from quayside.schemas import DAILY_VALUES, FOODS, LOADED_AT, PETS, TableSpec
from quayside.scratch import materialize, materialize_with_metrics
from quayside.sinks.warehouse import LedgerEntries, Table, Warehouse
from quayside.sources.nutrition import (
    explode_food_records,
    extract_header_records,
    read_food_documents,
    read_foods_and_headers,
    read_header_documents,
)
from quayside.sources.pets import explode_pet_records, read_pet_documents
from quayside.sources.snapshot import read_bodies

log = logging.getLogger(__name__)

DOCUMENT_ORDER = ("doc_id", "pos")


def load_documents(
    pet_docs: DataFrame, nutrition_docs: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Run the pets, foods and daily values loads concurrently; see ``run_loads``."""
    parse_once = cache(partial(read_foods_and_headers, nutrition_docs))
    parse_lock = Lock()

    def get_parsed_nutrition() -> tuple[DataFrame, DataFrame]:
        # The first XML load to acquire the lock parses the documents; the other reuses the cached result.
        with parse_lock:
            return parse_once()

    loads = {
        PETS: lambda: load_pets(pet_docs, warehouse),
        FOODS: lambda: upsert_foods(get_parsed_nutrition()[0], warehouse),
        DAILY_VALUES: lambda: replace_daily_values(
            get_parsed_nutrition()[1], warehouse
        ),
    }
    return run_loads(loads, warehouse)


def run_loads(
    loads: Mapping[TableSpec, Callable[[], int]], warehouse: Warehouse
) -> DataFrame:
    """Run loads concurrently and return each target's input record count and row counts before and after.

    The loads are independent: a failure neither cancels nor rolls back the others, and is raised once all finish.
    """

    def run_with_counts(spec: TableSpec) -> dict:
        table = warehouse.table(spec)
        rows_before = table.read().count()
        input_count = loads[spec]()
        return {
            "target": spec.name,
            "rows_before": rows_before,
            "offered": input_count,
            "rows_after": table.read().count(),
        }

    results = run_concurrently(
        warehouse.spark, {spec.name: partial(run_with_counts, spec) for spec in loads}
    )
    return warehouse.spark.createDataFrame(pa.Table.from_pylist(list(results.values())))


def load_pets(documents: DataFrame, warehouse: Warehouse) -> int:
    """Upsert pets from JSON documents by name and return the input record count, including duplicates."""
    return upsert_pets(materialize(read_pet_documents(documents)), warehouse)


def load_foods(documents: DataFrame, warehouse: Warehouse) -> int:
    """Upsert foods from XML documents by name and manufacturer, and return the input record count."""
    return upsert_foods(materialize(read_food_documents(documents)), warehouse)


def load_daily_values(documents: DataFrame, warehouse: Warehouse) -> int:
    """Replace the daily values with the latest XML header and return the number of documents that have a header.

    If no document has a header, the existing row is kept. An empty header replaces it with nulls.
    """
    return replace_daily_values(read_header_documents(documents), warehouse)


def get_rejects_spec(spec: TableSpec) -> TableSpec:
    """Return the spec of the table that lists the documents rejected by the given table's latest load."""
    columns = {
        "doc_id": "bigint",
        "path": "string",
        "received_at": "timestamp_ntz",
        "status": "string",
    }
    return TableSpec(f"{spec.name}_rejects", {**columns, "detail": "string"})


def is_rejected() -> Column:
    """Return whether a parsed document is present but badly encoded, malformed or invalid."""
    return col("status").isin("bad_encoding", "malformed", "invalid")


def extract_pets(spark: SparkSession, snapshot: str) -> DataFrame:
    """Extract typed pet records from the snapshot's documents without merging, including those with no name."""
    return explode_pet_records(
        read_pet_documents(read_bodies(spark, snapshot, "pet_docs"))
    ).drop("received_at")


def extract_foods(spark: SparkSession, snapshot: str) -> DataFrame:
    """Extract typed food records from the snapshot's documents without merging."""
    return explode_food_records(
        read_food_documents(read_bodies(spark, snapshot, "nutrition_docs"))
    ).drop("received_at")


def ingest_pets(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the snapshot's JSON documents and return the pets table."""
    warehouse = sandbox(spark, snapshot, PETS)
    load_pets(read_bodies(spark, snapshot, "pet_docs"), warehouse)
    return warehouse.table(PETS).read()


def ingest_foods(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the snapshot's XML documents and return the foods table."""
    warehouse = sandbox(spark, snapshot, FOODS)
    load_foods(read_bodies(spark, snapshot, "nutrition_docs"), warehouse)
    return warehouse.table(FOODS).read()


def ingest_daily_values(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the snapshot's XML documents and return the daily values table."""
    warehouse = sandbox(spark, snapshot, DAILY_VALUES)
    load_daily_values(read_bodies(spark, snapshot, "nutrition_docs"), warehouse)
    return warehouse.table(DAILY_VALUES).read()


def ingest_documents(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run all three loads on the snapshot and return the load counts for each table."""
    warehouse = sandbox(spark, snapshot, PETS, FOODS, DAILY_VALUES)
    return load_documents(
        *(
            read_bodies(spark, snapshot, name)
            for name in ("pet_docs", "nutrition_docs")
        ),
        warehouse,
    )


def upsert_pets(
    parsed: DataFrame, warehouse: Warehouse, ledger: LedgerEntries | None = None
) -> int:
    """Like ``load_pets``, but for parsed documents. Any ledger entries are committed with the rows."""
    _write_rejects(parsed, PETS, warehouse)
    return _upsert(
        explode_pet_records(parsed.where(col("status") == "ok")),
        warehouse.table(PETS),
        ledger,
    )


def upsert_foods(
    parsed: DataFrame, warehouse: Warehouse, ledger: LedgerEntries | None = None
) -> int:
    """Like ``load_foods``, but for parsed documents. Any ledger entries are committed with the rows."""
    _write_rejects(parsed, FOODS, warehouse)
    return _upsert(explode_food_records(parsed), warehouse.table(FOODS), ledger)


def replace_daily_values(
    headers: DataFrame, warehouse: Warehouse, ledger: LedgerEntries | None = None
) -> int:
    """Like ``load_daily_values``, but for parsed documents. Any ledger entries are committed with the row."""
    table = warehouse.table(DAILY_VALUES)
    header_doc_id = when(col("status") == "ok", col("doc_id"))
    parsed, metrics = materialize_with_metrics(
        headers, offered=count(header_doc_id), last=F.max(header_doc_id)
    )
    _write_rejects(parsed, DAILY_VALUES, warehouse)
    latest_header = extract_header_records(
        parsed.where(col("doc_id") == metrics["last"])
    ).withColumnRenamed("received_at", LOADED_AT)
    # Tag the load with a digest of its source so that a rerun does not allocate another surrogate id.
    source_digest = (
        metrics["offered"]
        and latest_header.select(sha2(to_json(struct("*")), 256)).collect()[0][0]
    )
    if source_digest and [load.tag for load in table.loads() if load.tag][-1:] != [
        source_digest
    ]:
        new_id = get_max_surrogate_id(table.read(), DAILY_VALUES.surrogate) + 1
        table.replace(
            latest_header.withColumn(DAILY_VALUES.surrogate, lit(new_id)),
            ledger,
            source_digest,
        )
        log.info("%s holds the header of document %d", table.name, metrics["last"])
    elif ledger:
        table.append(table.read().limit(0), ledger)
    return metrics["offered"]


def _upsert(records: DataFrame, table: Table, ledger: LedgerEntries | None) -> int:
    batch = records.withColumnRenamed("received_at", LOADED_AT)
    upsert = plan_upsert(table.read(), batch, table.spec, DOCUMENT_ORDER)
    table.merge(upsert.rows, ledger)
    log.info("%s: %s", table.name, upsert)
    return upsert.offered


def _write_rejects(parsed: DataFrame, spec: TableSpec, warehouse: Warehouse) -> None:
    rejects_table = warehouse.table(get_rejects_spec(spec))
    if "path" not in parsed.columns:
        parsed = parsed.withColumn("path", lit(None))
    if rejected_count := rejects_table.replace(parsed.where(is_rejected())):
        log.warning("Rejected %d documents; see %s", rejected_count, rejects_table.name)
