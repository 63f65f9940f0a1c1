"""Read snapshots: folders that store each feed and staging table as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside import schemas
from quayside.operators.costly import ensure_parallelism

STORED_TABLE_NAMES = {
    schemas.READINGS: "stored_readings",
    schemas.PETS: "stored_pets",
    schemas.FOODS: "stored_foods",
    schemas.DAILY_VALUES: "stored_daily_values",
}

SNAPSHOT_SCHEMAS = {
    "raw_readings": schemas.RAW_READINGS,
    "export_rows": schemas.EXPORT_ROWS,
    "csv_files": schemas.UPLOADED_FILES,
    "pet_docs": schemas.DOCUMENTS,
    "pet_batches": schemas.PET_BATCHES,
    "nutrition_docs": schemas.DOCUMENTS,
    "food_batches": schemas.FOOD_BATCHES,
    **{name: spec.columns for spec, name in STORED_TABLE_NAMES.items()},
}


def read_snapshot(spark: SparkSession, snapshot_dir: str, table_name: str) -> DataFrame:
    """Read a snapshot table with an explicit schema, so no file is opened for schema inference."""
    return spark.read.schema(schemas.to_ddl(SNAPSHOT_SCHEMAS[table_name])).parquet(
        f"{snapshot_dir}/{table_name}.parquet"
    )


def read_bodies(spark: SparkSession, snapshot_dir: str, table_name: str) -> DataFrame:
    """Read a snapshot table of whole files or documents, partitioned across all cores for parsing."""
    return ensure_parallelism(read_snapshot(spark, snapshot_dir, table_name))
