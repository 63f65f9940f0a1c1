"""Reports on temperature distributions and the effect of alternatives to the global clamp bounds.

The functions expect valid readings as produced by ``quayside.sources.readings``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from quayside.functions.numbers import clamp
from quayside.operators.lookup import join_lookup
from quayside.operators.quantiles import (
    compute_clamp_bounds,
    exact_quantiles,
    compute_group_bounds,
    winsorize,
)
from quayside.operators.ranking import top_and_bottom_k
from quayside.operators.trailing import LOOKBACK_DAYS, spread_over_windows
from quayside.plans.cleaning import (
    EXTREME_TYPES,
    REPORT_DAYS,
    weighted_mean,
    ranking_score,
    count_temperatures,
)
from quayside.scratch import materialize
from quayside.sources.readings import BOTH_SIDES, room_readings, get_valid_readings
from quayside.sources.snapshot import read_snapshot

PROBE_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def compute_daily_series(valid_df: DataFrame) -> DataFrame:
    """Compute each date's mean and rank before and after clamping, to show the impact of outliers."""
    counts_df = materialize(count_temperatures(valid_df))
    bounds = compute_clamp_bounds(counts_df, "temp", weight="readings")
    daily_df = counts_df.groupBy("noted_date").agg(
        F.sum("readings").alias("readings"),
        weighted_mean(col("temp")).alias("raw_mean"),
        weighted_mean(bounds.clamp(col("temp"))).alias("mean_temp"),
    )

    def rank_by(mean_col: str) -> Column:
        # A single-partition window is safe: there is one row per calendar date, regardless of feed size.
        return row_number().over(
            Window.orderBy(ranking_score(mean_col).desc(), "noted_date")
        )

    return daily_df.withColumns(
        {"raw_rank": rank_by("raw_mean"), "hot_rank": rank_by("mean_temp")}
    )


def compute_probe_quantiles(valid_df: DataFrame) -> DataFrame:
    """Compute exact temperature percentiles for each room's indoor and outdoor probes."""
    return exact_quantiles(
        valid_df, "temp", PROBE_QUANTILES, ["room_id", "side"]
    ).withColumnRenamed("count", "readings")


def clamp_per_room(valid_df: DataFrame) -> DataFrame:
    """Clamp each reading to its room's percentiles, so cold storage rooms are not clipped to the global bounds."""
    readings_df = materialize(
        valid_df.select("line_id", "room_id", "noted_date", "temp")
    )
    clamped_df = winsorize(
        readings_df.withColumn("raw_temp", col("temp")), "temp", ["room_id"]
    )
    return clamped_df.select(
        "line_id", "room_id", "noted_date", "raw_temp", "low", "high", "temp"
    )


def clamp_to_trailing_days(valid_df: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Clamp each reading to the percentiles of the trailing window ending on its date, to account for seasonality."""
    readings_df = materialize(valid_df.select("line_id", "noted_date", "temp"))
    windows_df = spread_over_windows(
        count_temperatures(readings_df), "noted_date", days
    )
    bounds_df = compute_group_bounds(
        windows_df, "temp", ["window_end"], weight="readings"
    )
    with_bounds_df = join_lookup(
        readings_df,
        bounds_df.withColumnRenamed("window_end", "noted_date"),
        ["noted_date"],
    )
    clamped_temp = clamp(col("temp"), col("low"), col("high")).alias("temp")
    return with_bounds_df.select(
        "line_id",
        "noted_date",
        col("temp").alias("raw_temp"),
        "low",
        "high",
        clamped_temp,
    )


def rank_extreme_days_per_room(
    valid_df: DataFrame, days: int = REPORT_DAYS
) -> DataFrame:
    """Rank each room's hottest and coldest days after clamping to that room's percentiles."""
    counts_df = winsorize(
        materialize(count_temperatures(valid_df, "room_id")),
        "temp",
        ["room_id"],
        weight="readings",
    )
    daily_df = counts_df.groupBy("room_id", "noted_date").agg(
        weighted_mean(col("temp")).alias("temp"), F.sum("readings").alias("readings")
    )
    ranked_df = top_and_bottom_k(
        daily_df, days, ranking_score("temp"), "noted_date", EXTREME_TYPES, ["room_id"]
    )
    return ranked_df.select("room_id", "side", "pos", "noted_date", "temp", "readings")


def daily_means(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each day's mean and rank with and without clamping, to show the impact of outliers."""
    return compute_daily_series(
        get_valid_readings(read_snapshot(spark, snapshot, "raw_readings"))
    )


def room_temperature_quantiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return five exact percentiles for each probe in each room."""
    return compute_probe_quantiles(
        room_readings(read_snapshot(spark, snapshot, "raw_readings"), BOTH_SIDES)
    )


def winsorize_per_room(spark: SparkSession, snapshot: str) -> DataFrame:
    """Clamp indoor readings to per-room bounds, which suits cold storage; a null ``room_id`` is its own group."""
    return clamp_per_room(
        get_valid_readings(read_snapshot(spark, snapshot, "raw_readings"))
    )


def winsorize_trailing_window(spark: SparkSession, snapshot: str) -> DataFrame:
    """Clamp indoor readings to the bounds of a trailing six-day window, to account for seasonality."""
    return clamp_to_trailing_days(
        get_valid_readings(read_snapshot(spark, snapshot, "raw_readings"))
    )


def room_extreme_days(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the five hottest and five coldest days for each room."""
    return rank_extreme_days_per_room(
        room_readings(read_snapshot(spark, snapshot, "raw_readings"))
    )
