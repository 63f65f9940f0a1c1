"""Daily temperature levels adjusted for which rooms reported on each date.

Each reading is modelled as a date level plus a room offset, fitted by least squares with a unit ridge penalty
on the offsets. Given the levels, each offset has a closed form, which leaves one linear system in the levels
alone. It is solved by the conjugate gradient method: the driver holds one value per calendar date, and each
iteration is an aggregation over the room-day cells, which stay on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    inline,
    lit,
    split,
    struct,
)

from quayside.operators.lookup import join_lookup
from quayside.plans.daily_summary import room_days
from quayside.scratch import materialize, materialize_with_metrics
from quayside.sources.snapshot import read_snapshot

# Exact arithmetic needs at most one iteration per unknown; rounding errors can require more.
_MAX_ITERATIONS_PER_UNKNOWN = 10


def adjusted_daily_means(readings: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Return the reading count, raw mean and room-adjusted temperature level for each date."""
    spark = readings.sparkSession
    room_days_df = materialize(
        room_days(readings).select("room_id", "noted_date", "readings", "sum_temp")
    )
    daily_totals = (
        room_days_df.groupBy("noted_date")
        .sum("readings", "sum_temp")
        .toArrow()
        .sort_by("noted_date")
    )
    dates = daily_totals[0]
    counts = daily_totals[1].to_numpy()
    sums = daily_totals[2].to_numpy()
    day_index_df = spark.createDataFrame(
        pa.table(
            {"noted_date": dates, "day": np.arange(len(daily_totals), dtype="int32")}
        )
    )
    # The collected list is bounded: a room has at most one cell per calendar date, regardless of its reading count.
    rooms_df, metrics = materialize_with_metrics(
        join_lookup(room_days_df, day_index_df, ["noted_date"])
        .groupBy("room_id")
        .agg(
            collect_list(struct("day", "readings")).alias("cells"),
            F.sum("readings").alias("room_readings"),
            F.sum("sum_temp").alias("room_sum"),
        ),
        rooms=count("*"),
    )

    def matvec(levels: np.ndarray) -> np.ndarray:
        level_by_day = split(lit(",".join(map(str, levels))), ",").cast("array<double>")
        level_sum = aggregate(
            "cells",
            lit(0.0),
            lambda acc, cell: acc + cell.readings * level_by_day[cell.day],
        )
        return counts * levels - _sum_room_offsets_per_day(rooms_df, level_sum)

    # Only the penalty constrains a uniform shift of the levels against the offsets, so such an error appears in
    # the residual divided by the number of readings per room. Tighten the tolerance to compensate.
    tolerance_scale = metrics["rooms"] / max(counts.sum(), 1)
    rhs = sums - _sum_room_offsets_per_day(rooms_df, col("room_sum"))
    levels = _solve_conjugate_gradient(
        matvec, rhs, sums / counts, counts, tolerance * tolerance_scale
    )
    result = {
        "noted_date": dates,
        "readings": counts,
        "mean_temp": sums / counts,
        "adjusted_temp": levels,
    }
    return spark.createDataFrame(pa.table(result))


def room_adjusted_daily_means(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return daily temperature levels that do not depend on which rooms reported that day."""
    return adjusted_daily_means(read_snapshot(spark, snapshot, "stored_readings"))


def _sum_room_offsets_per_day(rooms_df: DataFrame, residual_sum: Column) -> np.ndarray:
    """Fit each room's offset to its ``residual_sum`` and sum the offsets per day, weighted by reading count."""
    room_offsets_df = rooms_df.select(
        (residual_sum / (col("room_readings") + 1)).alias("offset"), "cells"
    )
    daily_offsets_df = (
        room_offsets_df.select("offset", inline("cells"))
        .groupBy("day")
        .agg(F.sum(col("readings") * col("offset")))
    )
    return daily_offsets_df.toArrow().sort_by("day")[1].to_numpy()


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    initial_guess: np.ndarray,
    preconditioner: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    if not initial_guess.size:
        return initial_guess
    solution = initial_guess
    residual = rhs - matvec(initial_guess)
    direction = np.zeros_like(initial_guess)
    prev_rho = 1.0
    for _ in range(_MAX_ITERATIONS_PER_UNKNOWN * initial_guess.size):
        scaled_residual = residual / preconditioner
        if np.abs(scaled_residual).max() <= tolerance:
            return solution
        rho = residual @ scaled_residual
        direction = scaled_residual + rho / prev_rho * direction
        matvec_direction = matvec(direction)
        step_size = rho / (direction @ matvec_direction)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec_direction
        prev_rho = rho
    raise ArithmeticError("The daily levels did not converge.")
