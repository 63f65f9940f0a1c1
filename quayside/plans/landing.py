"""Ingest JSON and XML files from a landing folder exactly once, tracking every file in a ledger.

Each of the three tables has its own ledger, committed atomically with its rows. This keeps the loads independent:
if one fails, the next run loads the missed files into that table only.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, size, when

from quayside.operators.lookup import join_lookup
from quayside.operators.merge import get_max_surrogate_id
from quayside.plans.documents import (
    is_rejected,
    replace_daily_values,
    run_loads,
    upsert_foods,
    upsert_pets,
)
from quayside.schemas import DAILY_VALUES, FOODS, PETS, TableSpec
from quayside.scratch import materialize, materialize_with_metrics
from quayside.sinks.warehouse import LedgerEntries, Warehouse
from quayside.sources.landed_files import read_files
from quayside.sources.nutrition import read_foods_and_headers
from quayside.sources.pets import NO_PETS_ARRAY, read_pet_documents

LANDED_FILE_LEDGER = TableSpec(
    "landed",
    {
        "doc_id": "bigint",
        "run": "int",
        "size_bytes": "bigint",
        "status": "string",
        "offered": "bigint",
        "detail": "string",
        "path": "string",
    },
)


def run_ingest(pets_path: str, nutrition_path: str, warehouse: Warehouse) -> DataFrame:
    """Load new files from two paths, globs or folders, either of which may be missing. Only new files are opened."""

    def read_new_files(path: str, *specs: TableSpec) -> DataFrame:
        max_doc_id = max(
            get_max_surrogate_id(_read_ledger(warehouse, spec), "doc_id")
            for spec in specs
        )
        return read_files(
            warehouse.spark,
            path,
            skip=_get_processed_paths(warehouse, *specs),
            after_id=max_doc_id,
        )

    return _load_files(
        read_new_files(pets_path, PETS),
        read_new_files(nutrition_path, FOODS, DAILY_VALUES),
        warehouse,
        None,
    )


def load_new_files(
    pet_files_df: DataFrame,
    nutrition_files_df: DataFrame,
    warehouse: Warehouse,
    run_id: int | None = None,
) -> DataFrame:
    """Like ``run_ingest``, for DataFrames of ``doc_id``, ``received_at``, ``body``, ``size_bytes`` and ``path``.

    ``run_id`` is the run number recorded in the ledger. It defaults to the ledger's highest run number plus one.
    """

    def filter_unprocessed(files_df: DataFrame, *specs: TableSpec) -> DataFrame:
        processed_df = _get_processed_paths(warehouse, *specs).withColumn(
            "recorded", lit(True)
        )
        return (
            join_lookup(files_df, processed_df, ["path"], "left")
            .where(col("recorded").isNull())
            .drop("recorded")
        )

    return _load_files(
        filter_unprocessed(pet_files_df, PETS),
        filter_unprocessed(nutrition_files_df, FOODS, DAILY_VALUES),
        warehouse,
        run_id,
    )


def read_file_ledger(warehouse: Warehouse) -> DataFrame:
    """Return every processed file by ``source``: ``loaded`` with its record count, or its rejection reason."""
    sources = {"pets": PETS, "nutrition": FOODS}
    pets_df, foods_df = (
        _read_ledger(warehouse, spec).select(lit(name).alias("source"), "*")
        for name, spec in sources.items()
    )
    return pets_df.unionByName(foods_df)


def _load_files(
    pet_files_df: DataFrame,
    nutrition_files_df: DataFrame,
    warehouse: Warehouse,
    run_id: int | None,
) -> DataFrame:
    run_id = (
        get_max_surrogate_id(read_file_ledger(warehouse), "run") + 1
        if run_id is None
        else run_id
    )
    cached_parse = cache(partial(read_foods_and_headers, nutrition_files_df))
    parse_lock = Lock()

    def load(
        parsed_df: DataFrame,
        write_fn: Callable[[DataFrame, Warehouse, LedgerEntries], int],
    ) -> int:
        return (
            0
            if parsed_df.isEmpty()
            else write_fn(
                parsed_df, warehouse, _build_ledger_entries(parsed_df, run_id)
            )
        )

    def parse_pets() -> DataFrame:
        # Treat valid JSON without a pets array as empty rather than malformed.
        status = when(col("detail") == NO_PETS_ARRAY, "empty").otherwise(col("status"))
        return materialize(
            read_pet_documents(pet_files_df).withColumn("status", status)
        )

    def parse_nutrition(spec: TableSpec) -> DataFrame:
        with parse_lock:
            parsed_df = dict(zip((FOODS, DAILY_VALUES), cached_parse()))[spec]
        # A table can only have processed some of these files if one of the two XML loads failed in an earlier run.
        processed_df = _get_processed_paths(warehouse, spec).join(
            parsed_df.select("path"), "path", "left_semi"
        )
        processed_df, metrics = materialize_with_metrics(processed_df, files=count("*"))
        return (
            materialize(parsed_df.join(processed_df, "path", "left_anti"))
            if metrics["files"]
            else parsed_df
        )

    loads = {
        PETS: lambda: load(parse_pets(), upsert_pets),
        FOODS: lambda: load(parse_nutrition(FOODS), upsert_foods),
        DAILY_VALUES: lambda: load(parse_nutrition(DAILY_VALUES), replace_daily_values),
    }
    return run_loads(loads, warehouse)


def _build_ledger_entries(parsed_df: DataFrame, run_id: int) -> LedgerEntries:
    columns = {
        "run": lit(run_id),
        "status": when(is_rejected(), col("status")).otherwise("loaded"),
        "offered": when(col("status") == "ok", size("records")).otherwise(0),
    }
    return LedgerEntries(LANDED_FILE_LEDGER, parsed_df.withColumns(columns))


def _read_ledger(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    return warehouse.table(spec).ledger(LANDED_FILE_LEDGER)


def _get_processed_paths(
    warehouse: Warehouse, spec: TableSpec, *other_specs: TableSpec
) -> DataFrame:
    """Return the paths recorded in the ledgers of all the given tables."""
    paths_df = _read_ledger(warehouse, spec).select("path")
    return (
        paths_df.join(
            _get_processed_paths(warehouse, *other_specs), "path", "left_semi"
        )
        if other_specs
        else paths_df
    )
