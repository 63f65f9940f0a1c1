"""Clean the raw sensor feed and report its hottest and coldest days.

Cleaning keeps indoor readings with a valid timestamp and a finite temperature, truncates timestamps to dates, and
clamps temperatures to the 5th and 95th percentiles of the retained rows. Outliers are winsorized, not removed.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    avg,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from quayside.functions.compare import first_matching_condition
from quayside.functions.dates import DAY_FIRST_FORMAT
from quayside.operators.quantiles import (
    DEFAULT_TAIL_QUANTILES,
    Bounds,
    compute_clamp_bounds,
)
from quayside.operators.ranking import top_and_bottom_k
from quayside.plans.sandbox import create_sandbox_warehouse
from quayside.schemas import READING_HEADER, READING_TEXT, TableSpec, to_ddl
from quayside.scratch import materialize, new_scratch_path
from quayside.sinks.files import write_csv, write_json_document
from quayside.sinks.warehouse import Warehouse
from quayside.sources.csv_folders import READINGS_CSV, CsvDialect, read_all_columns
from quayside.sources.readings import (
    INDOOR,
    OUTDOOR,
    restore_raw_text,
    parse_readings,
    get_valid_readings,
)
from quayside.sources.snapshot import read_snapshot

log = logging.getLogger(__name__)

EXTREME_TYPES = ("hot", "cold")
REPORT_DAYS = 5
_DROP_REASONS = ("outdoor", "bad_flag", "bad_date", "bad_temp")
DROPPED_READINGS = TableSpec(
    "dropped_readings", {"line_id": "bigint", "reason": "string", **READING_TEXT}
)


@dataclass(frozen=True)
class Rules:
    """Cleaning settings: sensor location to keep, timestamp formats, clamping quantiles and days to report."""

    side: str = INDOOR
    layouts: tuple[str, ...] = (DAY_FIRST_FORMAT,)
    tails: tuple[float, float] = DEFAULT_TAIL_QUANTILES
    days: int = REPORT_DAYS


DEFAULT_CLEANING_CONFIG = Rules()


class CleaningResult(NamedTuple):
    """Clean readings, including ``line_id``, and the bounds used to clamp their temperatures."""

    rows: DataFrame
    bounds: Bounds


def run_cleaning(
    spark: SparkSession,
    raw_csv: str,
    clean_csv: str,
    report_path: str,
    config: Rules = DEFAULT_CLEANING_CONFIG,
    dialect: CsvDialect = READINGS_CSV,
    *,
    with_bounds: bool = False,
) -> DataFrame:
    """Clean the CSV at ``raw_csv``, overwrite the clean CSV and the JSON report, and return the ranked days.

    The clean CSV contains the five reading columns followed by any extra input columns.
    """
    raw_df, header = read_all_columns(spark, raw_csv, dialect)
    cleaned = clean(raw_df, config, header)
    # The reader's partitions are in feed order and nothing here shuffles them, so there is no need to sort.
    write_csv(cleaned.rows, clean_csv, header)
    daily_means = cleaned.rows.groupBy("noted_date").agg(avg("temp").alias("temp"))
    ranked_days = materialize(rank_days(daily_means, config.days))
    write_json_document(
        nest_report(ranked_days, config.days, cleaned.bounds if with_bounds else None),
        report_path,
    )
    return ranked_days


def clean(
    raw_df: DataFrame,
    config: Rules = DEFAULT_CLEANING_CONFIG,
    columns: Iterable[str] = READING_HEADER,
) -> CleaningResult:
    """Parse, filter and clamp raw readings. Valid rows are materialized so that parsing runs only once."""
    valid_df = materialize(
        get_valid_readings(raw_df, [config.side], config.layouts).select(
            "line_id", *columns
        )
    )
    bounds = compute_clamp_bounds(valid_df, "temp", config.tails)
    log.info("Clamping temperatures to the range from %s to %s", *bounds)
    return CleaningResult(
        valid_df.withColumn("temp", bounds.clamp(col("temp"))), bounds
    )


def write_clean_csv(df: DataFrame, path: str) -> None:
    """Write clean readings in feed order, which determines the record a load keeps when deduplicating by id."""
    write_csv(df.orderBy("line_id"), path)


def count_temperatures(valid_df: DataFrame, *keys: str) -> DataFrame:
    """Count ``readings`` per key, date and temperature, which is enough to compute daily means for any bounds."""
    return valid_df.groupBy(*keys, "noted_date", "temp").agg(
        count("*").alias("readings")
    )


def weighted_mean(temp: Column) -> Column:
    """Return the mean of ``temp`` weighted by the ``readings`` count."""
    return F.sum(temp * col("readings")) / F.sum("readings")


def ranking_score(mean_col: str) -> Column:
    """Round a mean for ranking so that floating-point summation order cannot affect ties."""
    return F.round(mean_col, 9)


def rank_days(daily_means: DataFrame, days: int = REPORT_DAYS) -> DataFrame:
    """Return the hottest and coldest dates by mean ``temp``, breaking ties by earliest date."""
    ranked_days = top_and_bottom_k(
        daily_means, days, ranking_score("temp"), "noted_date", EXTREME_TYPES
    )
    return ranked_days.select("side", "pos", "noted_date", "temp")


def rank_days_from_counts(
    temp_counts: DataFrame, config: Rules = DEFAULT_CLEANING_CONFIG
) -> tuple[DataFrame, Bounds]:
    """Compute the ranked days and clamping bounds from pre-aggregated temperature counts."""
    temp_counts = materialize(temp_counts)
    bounds = compute_clamp_bounds(temp_counts, "temp", config.tails, weight="readings")
    daily_means = temp_counts.groupBy("noted_date").agg(
        weighted_mean(bounds.clamp(col("temp"))).alias("temp")
    )
    return rank_days(daily_means, config.days), bounds


def nest_report(
    ranked_days: DataFrame, days: int = REPORT_DAYS, bounds: Bounds | None = None
) -> DataFrame:
    """Build one row of sorted ``top_hot_<days>`` and ``top_cold_<days>`` arrays, after ``p05`` and ``p95`` if given."""

    def collect_ranked_days(extreme_type: str) -> Column:
        entry = when(
            col("side") == extreme_type,
            struct("pos", struct("noted_date", "temp").alias("day")),
        )
        return array_sort(collect_list(entry))["day"].alias(
            _report_field_name(extreme_type, days)
        )

    bound_cols = [
        lit(bound).cast("double").alias(name)
        for name, bound in zip(("p05", "p95"), bounds or ())
    ]
    return ranked_days.agg(*bound_cols, *map(collect_ranked_days, EXTREME_TYPES))


def read_report(
    spark: SparkSession, report_path: str, days: int = REPORT_DAYS
) -> DataFrame:
    """Read the JSON report as a single nested row."""
    array_fields = {
        _report_field_name(
            extreme_type, days
        ): "array<struct<noted_date: date, temp: double>>"
        for extreme_type in EXTREME_TYPES
    }
    return spark.read.json(
        report_path,
        to_ddl({"p05": "double", "p95": "double", **array_fields}),
        mode="FAILFAST",
    )


def flatten_report(report_df: DataFrame, days: int = REPORT_DAYS) -> DataFrame:
    """Flatten a nested report into one row per ranked day."""
    rankings = array(
        *(
            struct(
                lit(extreme_type),
                col(_report_field_name(extreme_type, days)).alias("days"),
            )
            for extreme_type in EXTREME_TYPES
        )
    )
    exploded = report_df.select(inline(rankings).alias("side", "days")).select(
        "side", posexplode("days")
    )
    return exploded.select("side", (col("pos") + 1).alias("pos"), "col.*")


def drop_reason() -> Column:
    """Return the reason cleaning drops a parsed reading, or null if the reading is kept."""
    side = col("side")
    drop_conditions = (
        side == OUTDOOR,
        side.isNull(),
        col("noted_at").isNull(),
        col("temp").isNull(),
    )
    return first_matching_condition(dict(zip(_DROP_REASONS, drop_conditions)))


def observe_drop_reasons(parsed_df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the parsed rows and an observation of their counts per drop reason, available after an action runs."""
    observation = Observation()
    return (
        parsed_df.observe(
            observation,
            *(
                count_if(drop_reason() == reason).alias(reason)
                for reason in _DROP_REASONS
            ),
        ),
        observation,
    )


def quarantine_dropped_readings(raw_df: DataFrame, warehouse: Warehouse) -> int:
    """Overwrite the quarantine table with the raw rows that cleaning drops, each with its drop reason."""
    with_reason = parse_readings(raw_df).withColumn("reason", drop_reason())
    dropped_count = warehouse.table(DROPPED_READINGS).replace(
        restore_raw_text(with_reason.where(col("reason").isNotNull()))
    )
    log.info("Quarantined %d raw readings", dropped_count)
    return dropped_count


def clean_readings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Clean the snapshot's readings, write them as CSV to a scratch directory and return them."""
    clean_df = clean(read_snapshot(spark, snapshot, "raw_readings")).rows
    write_clean_csv(clean_df, new_scratch_path(spark, "clean-csv"))
    return clean_df


def extremes_report_with_bounds(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write the snapshot's hottest and coldest days and clamping bounds as a JSON report, and read it back."""
    temp_counts = count_temperatures(
        get_valid_readings(read_snapshot(spark, snapshot, "raw_readings"))
    )
    ranked_days, bounds = rank_days_from_counts(temp_counts)
    report_path = new_scratch_path(spark, "report")
    write_json_document(nest_report(ranked_days, bounds=bounds), report_path)
    return read_report(spark, report_path)


def quarantine_readings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Quarantine the snapshot's raw rows that cleaning drops and return the quarantine table."""
    warehouse = create_sandbox_warehouse(spark)
    quarantine_dropped_readings(
        read_snapshot(spark, snapshot, "raw_readings"), warehouse
    )
    return warehouse.table(DROPPED_READINGS).read()


def _report_field_name(extreme_type: str, days: int) -> str:
    return f"top_{extreme_type}_{days}"
