"""Full load: overwrite the readings table from a clean CSV, or reject the entire file.

Columns are mapped by position and validated like database constraints: valid quoting, five fields, a non-null
unique id, a valid date and an integer temperature. The input is parsed once and the same validated rows are
written, so an invalid, missing or concurrently modified input never corrupts the table.
"""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from quayside import folders
from quayside.operators.constraints import raise_on_violations
from quayside.schemas import READINGS, TableSpec
from quayside.scratch import materialize, materialize_with_metrics
from quayside.sinks.warehouse import Warehouse
from quayside.sources.csv_folders import READINGS_CSV, CsvDialect, read_by_position
from quayside.sources.readings import parse_exports

log = logging.getLogger(__name__)

_VIOLATION_TYPES = ("malformed", "null_id", "duplicate_id", "bad_date", "bad_temp")
REJECTED_EXPORTS = TableSpec(
    "rejected_exports", dict.fromkeys(("export_id", *_VIOLATION_TYPES), "bigint")
)


def run_full_load(
    clean_csv: str,
    warehouse: Warehouse,
    dialect: CsvDialect = READINGS_CSV,
    *,
    round_temp: bool = False,
) -> int:
    """Overwrite the readings table from one CSV and return the row count, or raise ``LoadRejected``.

    A CSV with no records truncates the table. The cleaning step writes fractional temperatures, so loading its
    output requires ``round_temp``.
    """
    table = warehouse.table(READINGS)
    parsed_df = _parse_exports(
        read_by_position(warehouse.spark, clean_csv, dialect), round_temp
    )
    raise_on_violations(READINGS, count_violations(parsed_df).first().asDict())
    row_count = table.replace(parsed_df)
    log.info("%s now holds %d rows", table.name, row_count)
    return row_count


def run_full_loads(
    exports_folder: str,
    warehouse: Warehouse,
    dialect: CsvDialect = READINGS_CSV,
    *,
    round_temp: bool = False,
) -> int:
    """Process a backlog of exports partitioned by ``export_id=N`` and return the table's row count.

    Each valid export would overwrite the previous one, so all are validated in one pass and only the latest valid
    export is written. Invalid exports are recorded in ``rejected_exports`` with their violation counts.
    """
    table = warehouse.table(READINGS)
    spark = warehouse.spark
    parsed_df = _parse_exports(
        read_by_position(spark, exports_folder, dialect, "export_id"), round_temp
    )
    # Take export ids from the partition listing, because an export with no records is also valid.
    export_ids = folders.list_partition_values(spark, exports_folder, "export_id")
    if not export_ids:
        return table.read().count()
    exports_df = spark.createDataFrame(pa.table({"export_id": export_ids}))
    is_valid = greatest(lit(0), *_VIOLATION_TYPES) == 0
    validation_df, metrics = materialize_with_metrics(
        exports_df.join(count_violations(parsed_df, "export_id"), "export_id", "left"),
        last_valid=F.max(when(is_valid, col("export_id"))),
    )
    rejected_table = warehouse.table(REJECTED_EXPORTS)
    if rejected_count := rejected_table.replace(validation_df.where(~is_valid)):
        log.warning("Rejected %d exports; see %s", rejected_count, rejected_table.name)
    if metrics["last_valid"] is None:
        row_count = table.read().count()
    else:
        row_count = table.replace(
            parsed_df.where(col("export_id") == metrics["last_valid"])
        )
    log.info("%s now holds %d rows", table.name, row_count)
    return row_count


def count_violations(parsed_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count the parsed records that violate each full-load constraint, grouped by ``group_cols``."""
    flag_cols = ("malformed", "bad_date", "bad_temp")
    id_counts_df = parsed_df.groupBy(*group_cols, "id").agg(
        count("*").alias("copies"), *(count_if(c).alias(c) for c in flag_cols)
    )
    occurrences = col("copies")
    has_id = col("id").isNotNull()
    return id_counts_df.groupBy(*group_cols).agg(
        F.sum(when(~has_id, occurrences).otherwise(0)).alias("null_id"),
        F.sum(when(has_id & (occurrences > 1), occurrences).otherwise(0)).alias(
            "duplicate_id"
        ),
        *(F.sum(c).alias(c) for c in flag_cols),
    )


def _parse_exports(raw_df: DataFrame, round_temp: bool) -> DataFrame:
    return materialize(
        parse_exports(raw_df, round_temp=round_temp).drop("date_text", "temp_text")
    )
