"""Approximate reports based on mergeable sketches and samples, for feeds where exact results are too expensive."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    substring,
    transform,
    when,
    xxhash64,
)

from quayside.functions.text import fold
from quayside.operators.ranking import top_k
from quayside.operators.trailing import LOOKBACK_DAYS, spread_over_windows
from quayside.scratch import materialize
from quayside.sources.readings import (
    room_readings,
    get_timestamped_readings,
    get_valid_readings,
)
from quayside.sources.snapshot import read_snapshot

_MONTHLY_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# 2 ** 14 registers give a HyperLogLog sketch a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_MERGE_GROUPS = 256


def estimate_monthly_quantiles(
    valid_readings: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate temperature percentiles per month and overall (``all``), within a relative ``rank_error``."""
    month = substring(col("noted_date").cast("string"), 1, 7)
    estimates = percentile_approx(
        "temp", list(_MONTHLY_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        valid_readings.select(month.alias("period"), "temp")
        .rollup("period")
        .agg(
            count("*").alias("readings"),
            *(estimates[i].alias(name) for i, name in enumerate(_MONTHLY_QUANTILES)),
        )
        .fillna("all", "period")
    )


def estimate_window_cardinality(
    readings: DataFrame, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the row count and approximate distinct id and room counts for each date's trailing window.

    HyperLogLog sketches are built once per day and then merged for each window.
    """
    columns_by_alias = {"distinct_ids": "id", "distinct_rooms": "room_id"}

    def build_sketch(column: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        return hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), _HLL_LG_CONFIG_K
        )

    daily_sketches = readings.groupBy("noted_date").agg(
        count("*").alias("rows"),
        *(
            build_sketch(column).alias(name)
            for name, column in columns_by_alias.items()
        ),
    )
    windows = (
        spread_over_windows(daily_sketches, "noted_date", days)
        .groupBy("window_end")
        .agg(
            F.max("noted_date").alias("newest"),
            F.sum("rows").alias("window_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in columns_by_alias
            ),
        )
    )
    return windows.where(col("newest") == col("window_end")).drop("newest")


def estimate_frequent_foods(pets: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the foods that account for roughly ``min_share`` or more of all mentions, using bounded memory.

    The count error is below 10% of that threshold, so every food that reaches it is returned, and foods
    20% or more below it are excluded.
    """
    share_cutoff = 0.9 * min_share
    # The frequent-items sketch has an error of at most 3.5 / sketch_size of the total count.
    sketch_size = math.ceil(3.5 / (0.05 * min_share))
    mentions = pets.select(explode(transform("fav_foods", fold)).alias("food")).where(
        col("food") != ""
    )
    # Merge the per-task sketches in groups first, so the final merge does not grow with the input.
    partial_sketches = (
        mentions.withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(food, {sketch_size})").alias("sketch"),
            count("*").alias("mentions"),
        )
    )
    # Group by a constant: on empty input, a global aggregate would return one row with an unreadable empty sketch.
    summary = (
        partial_sketches.groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
            F.sum("mentions").alias("total_mentions"),
        )
        .withColumn(
            "top", expr(f"approx_top_k_estimate(sketch, {math.ceil(1.25 / min_share)})")
        )
    )
    foods = summary.select(inline("top").alias("food", "mentions"), "total_mentions")
    return foods.where(col("mentions") >= share_cutoff * col("total_mentions"))


def sample_per_room(
    valid_readings: DataFrame, size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` readings per room, with ``weight`` set to the number of readings each represents.

    The readings with the lowest hashes are selected, so the sample does not depend on row order or partitioning.
    """
    readings = materialize(
        valid_readings.select("line_id", "room_id", "noted_date", "temp")
    )
    sample = top_k(
        readings, size, [xxhash64("line_id", lit(seed)), "line_id"], ["room_id"]
    )
    weight = col("count") / least("count", lit(size))
    return sample.join(readings.groupBy("room_id").count(), "room_id").select(
        *readings.columns, weight.alias("weight")
    )


def approx_clamp_bounds(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate temperature percentiles per month and overall in a single pass."""
    return estimate_monthly_quantiles(
        get_valid_readings(read_snapshot(spark, snapshot, "raw_readings"))
    )


def approx_distinct_readings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate distinct id and room counts for each six-day window, to help plan incremental loads."""
    return estimate_window_cardinality(
        get_timestamped_readings(read_snapshot(spark, snapshot, "raw_readings"))
    )


def approx_frequent_foods(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the foods that account for at least 0.5% of all mentions, using a fixed-size sketch."""
    return estimate_frequent_foods(read_snapshot(spark, snapshot, "pet_batches"))


def sample_readings_per_room(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return a deterministic sample of up to 50 readings per room, with weights that sum to the room's row count."""
    return sample_per_room(
        room_readings(read_snapshot(spark, snapshot, "raw_readings"))
    )
