"""Remove sensor spikes per room by iterative three-sigma clipping.

Each iteration removes all values too far from the mean of the remaining ones, until no outliers are left.
Clipping runs on a histogram of temperatures. A thermometer has few distinct values, so a room's histogram
normally fits in one task, which runs all iterations in memory. Rooms with more distinct values take one Spark
job per iteration.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, greatest, lit, sqrt

from quayside.operators.lookup import join_lookup, with_group_aggregates
from quayside.scratch import materialize, measure
from quayside.session import get_task_rows
from quayside.sources.readings import room_readings
from quayside.sources.snapshot import read_snapshot

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Prevents rounding errors from removing a value that lies exactly on the threshold.
_EPSILON = 1e-9
_RESULT_SCHEMA = (
    "room_id string, readings bigint, removed bigint, rounds bigint, "
    "mean_temp double, min_temp double, max_temp double"
)


def sigma_clip(valid_df: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Return each room's reading, outlier and iteration counts, and the mean and range of the retained values."""
    if sigmas < 1:
        raise ValueError(
            "Below one standard deviation, a pass could remove every value."
        )
    max_task_rows = get_task_rows(valid_df.sparkSession)
    histogram_df, row_count, _ = measure(valid_df.groupBy("room_id", "temp").count())
    result_dfs = []
    if row_count > max_task_rows:
        cardinality_df = histogram_df.groupBy("room_id").agg(
            F.count("*").alias("width")
        )
        flagged_df = join_lookup(
            histogram_df,
            cardinality_df.where(col("width") > max_task_rows),
            ["room_id"],
            "left",
        )
        result_dfs = _clip_distributed(
            flagged_df.where(col("width").isNotNull()).drop("width"), sigmas
        )
        histogram_df = flagged_df.where(col("width").isNull()).drop("width")

    def clip_room(histogram: pa.Table) -> pa.Table:
        return _clip_in_memory(histogram, sigmas)

    result_dfs.append(
        histogram_df.groupBy("room_id").applyInArrow(clip_room, _RESULT_SCHEMA)
    )
    return reduce(DataFrame.unionByName, result_dfs).withColumn(
        "rounds", col("rounds").cast("int")
    )


def sigma_clip_rooms(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each room's temperature statistics after clipping spikes beyond three standard deviations."""
    return sigma_clip(room_readings(read_snapshot(spark, snapshot, "raw_readings")))


def _clip_in_memory(histogram: pa.Table, sigmas: float) -> pa.Table:
    temps = histogram["temp"].to_numpy()
    counts = histogram["count"].to_numpy()
    reading_count, iterations = counts.sum(), 0
    while True:
        mean = np.average(temps, weights=counts)
        stddev = np.sqrt(np.average((temps - mean) ** 2, weights=counts))
        is_outlier = np.abs(temps - mean) > sigmas * stddev + _EPSILON
        if not is_outlier.any():
            break
        temps = temps[~is_outlier]
        counts = counts[~is_outlier]
        iterations = iterations + 1
    return pa.table(
        {
            "room_id": histogram["room_id"].slice(0, 1),
            "readings": [reading_count],
            "removed": [reading_count - counts.sum()],
            "rounds": [iterations],
            "mean_temp": [mean],
            "min_temp": [temps.min()],
            "max_temp": [temps.max()],
        }
    )


def _clip_distributed(histogram_df: DataFrame, sigmas: float) -> list[DataFrame]:
    """Return one DataFrame per iteration, holding the results for the rooms that converged in that iteration."""
    temp = col("temp")
    count = col("count")
    mean = col("mean_temp")
    remaining = measure(
        with_group_aggregates(histogram_df, ["room_id"], readings=F.sum(count))
    )
    converged_dfs = []
    while remaining.rows:
        with_mean_df = with_group_aggregates(
            remaining.frame, ["room_id"], mean_temp=F.sum(temp * count) / F.sum(count)
        )
        room_stats_df = materialize(
            with_mean_df.groupBy("room_id", "readings").agg(
                (col("readings") - F.sum(count)).alias("removed"),
                lit(len(converged_dfs)).alias("rounds"),
                first(mean).alias("mean_temp"),
                F.min(temp).alias("min_temp"),
                F.max(temp).alias("max_temp"),
                (
                    sigmas * sqrt(F.sum((temp - mean) ** 2 * count) / F.sum(count))
                    + _EPSILON
                ).alias("reach"),
            )
        )
        has_converged = greatest(col("max_temp") - mean, mean - col("min_temp")) <= col(
            "reach"
        )
        converged_dfs.append(room_stats_df.where(has_converged).drop("reach"))
        unconverged_df = join_lookup(
            remaining.frame,
            room_stats_df.where(~has_converged).select("room_id", mean, "reach"),
            ["room_id"],
        )
        remaining = measure(
            unconverged_df.where(F.abs(temp - mean) <= col("reach")).select(
                remaining.frame.columns
            )
        )
    return converged_dfs
