"""Clean uploaded CSV files with differing headers and merge them into one CSV, preserving extra columns."""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, size

from quayside.functions.dates import ISO_DATE_FORMAT
from quayside.operators.quantiles import compute_clamp_bounds
from quayside.plans.cleaning import observe_drop_reasons, drop_reason
from quayside.plans.sandbox import create_sandbox_warehouse
from quayside.plans.uploads import extract_accepted_records
from quayside.schemas import READING_HEADER
from quayside.scratch import materialize, new_scratch_path
from quayside.sinks.files import write_csv
from quayside.sinks.warehouse import Warehouse
from quayside.sources.landed_files import read_files
from quayside.sources.readings import parse_readings
from quayside.sources.snapshot import read_bodies
from quayside.sources.uploads import parse_by_name

log = logging.getLogger(__name__)

_RECORD_ORDER = ("file_id", "record_no")


def clean_upload_folder(folder: str, clean_csv: str, warehouse: Warehouse) -> DataFrame:
    """Run ``clean_uploads`` on all files in a folder, oldest first."""
    return clean_uploads(
        read_files(warehouse.spark, folder, "file_id", required=True),
        clean_csv,
        warehouse,
    )


def clean_uploads(
    files_df: DataFrame, clean_csv: str, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the clean CSV with the files' valid indoor readings, clamped, and return them.

    Malformed files are recorded in ``rejected_files``, and dropped record counts are logged. The returned rows
    hold their file's extra columns in ``extra_names`` and ``extra_values``; the CSV has a separate column for each.
    """
    parsed_df = parse_readings(
        extract_accepted_records(parse_by_name(files_df, with_extras=True), warehouse),
        [ISO_DATE_FORMAT],
    )
    observed_df, drop_observation = observe_drop_reasons(parsed_df)
    filtered_df = observed_df.where(drop_reason().isNull()).select(
        *_RECORD_ORDER, *READING_HEADER, "extra_names", "extra_values"
    )
    valid_df = materialize(filtered_df)
    log.info("Dropped records: %s", drop_observation.get)
    clamped_df = valid_df.withColumn(
        "temp", compute_clamp_bounds(valid_df, "temp").clamp(col("temp"))
    )

    header, extra_cols = dict(READING_HEADER), {}
    for i, (name, occurrence) in enumerate(_get_extra_columns(valid_df)):
        header[f"extra_{i}"], extra_cols[f"extra_{i}"] = name, _get_extra_value(
            name, occurrence
        )
    write_csv(
        clamped_df.orderBy(*_RECORD_ORDER).withColumns(extra_cols), clean_csv, header
    )
    return clamped_df


def clean_uploaded_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the cleaned indoor readings from the snapshot's uploads, with each file's extra columns."""
    files_df = read_bodies(spark, snapshot, "csv_files")
    return clean_uploads(
        files_df, new_scratch_path(spark, "clean-csv"), create_sandbox_warehouse(spark)
    )


def _get_extra_columns(df: DataFrame) -> list[tuple[str, int]]:
    """Return the extra output columns as (name, occurrence index) pairs, since a header may repeat a name."""
    names = col("extra_names")
    exploded_df = df.select(names).distinct().withColumn("name", explode(names))
    max_counts_df = exploded_df.groupBy("name").agg(
        F.max(size(F.filter(names, lambda x: x == col("name"))))
    )
    return [
        column
        for name, count in sorted(max_counts_df.collect())
        for column in itertools.product([name], range(count))
    ]


def _get_extra_value(name: str, occurrence: int) -> Column:
    return get(
        F.filter("extra_values", lambda _, i: col("extra_names")[i] == name), occurrence
    )
