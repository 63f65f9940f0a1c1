"""Per-room models: regression of indoor on outdoor temperature, and day-ahead temperature forecasts."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    date_sub,
    get,
    inline,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from quayside.operators.quantiles import exact_quantiles
from quayside.plans.daily_summary import room_days
from quayside.scratch import materialize_with_metrics
from quayside.sources.readings import BOTH_SIDES, INDOOR, OUTDOOR, room_readings
from quayside.sources.snapshot import read_snapshot

log = logging.getLogger(__name__)

# The weight that each exponential smoother gives to the latest day, from most to least responsive.
SMOOTHING_RATES = (0.7, 0.4, 0.15)
# Prevents a smoother with zero error from getting an infinite weight.
_ERROR_FLOOR = 1e-6


def fit_outdoor_response(valid_df: DataFrame, min_days: int = 10) -> DataFrame:
    """Fit a linear regression of daily indoor median on daily outdoor median for each room.

    A steep slope indicates a poorly insulated room. Medians make the fit robust to sensor spikes.
    """
    medians_df = exact_quantiles(
        valid_df, "temp", {"median": 0.5}, ["room_id", "noted_date", "side"]
    )
    daily_df = medians_df.groupBy("room_id", "noted_date").agg(
        *(
            F.max(when(col("side") == side, col("median"))).alias(side)
            for side in BOTH_SIDES
        )
    )
    fits_df = (
        daily_df.dropna(subset=BOTH_SIDES)
        .groupBy("room_id")
        .agg(
            count("*").alias("days"),
            regr_slope(INDOOR, OUTDOOR).alias("slope"),
            regr_intercept(INDOOR, OUTDOOR).alias("intercept"),
            regr_r2(INDOOR, OUTDOOR).alias("r_squared"),
            ((F.min(INDOOR) < F.max(INDOOR)) & (F.min(OUTDOOR) < F.max(OUTDOOR))).alias(
                "varies"
            ),
        )
    )
    return fits_df.where(col("varies") & (col("days") >= min_days)).drop("varies")


def backtest_forecasts(
    readings: DataFrame,
    test_days: int = 28,
    min_history: int = 7,
    rates: Sequence[float] = SMOOTHING_RATES,
) -> tuple[DataFrame, dict]:
    """Backtest day-ahead forecasts of each room's daily mean over the latest ``test_days`` days.

    Returns the forecasts and the mean absolute error of both the forecast and the baseline. The baseline is
    the average of the room's previous days. The forecast is an ensemble of exponential smoothers, each weighted
    by its inverse mean squared error for that room so far. Both use the room's full prior history.
    """
    daily_df, metrics = materialize_with_metrics(
        room_days(readings).select(
            "room_id", "noted_date", (col("sum_temp") / col("readings")).alias("actual")
        ),
        first_test_day=date_sub(F.max("noted_date"), test_days - 1),
    )
    series_df = daily_df.groupBy("room_id").agg(
        sort_array(collect_list(struct("noted_date", "actual"))).alias("days")
    )
    indexed_days = transform("days", lambda day, i: day.withField("history", i))
    test_start = lit(metrics["first_test_day"]).cast("date")
    eligible_days = F.filter(
        indexed_days,
        lambda day: (day["history"] >= min_history) & (day["noted_date"] >= test_start),
    )
    test_df = series_df.select(
        "room_id", col("days.actual").alias("means"), inline(eligible_days)
    )
    prior_means = F.slice("means", 1, col("history"))
    smoothers = {
        f"smoother_{i}": _exponential_smoothing(prior_means, rate)
        for i, rate in enumerate(rates)
    }
    weights, levels = (
        [col(name)[field] for name in smoothers] for field in ("trust", "level")
    )
    forecasts_df = test_df.withColumns(smoothers).select(
        *daily_df.columns,
        (
            aggregate(prior_means, lit(0.0), lambda acc, x: acc + x) / col("history")
        ).alias("baseline"),
        (
            sum(weight * level for weight, level in zip(weights, levels)) / sum(weights)
        ).alias("forecast"),
    )
    error_metrics = {
        f"{name}_error": avg(F.abs(col(name) - col("actual")))
        for name in ("forecast", "baseline")
    }
    return materialize_with_metrics(forecasts_df, **error_metrics)


def room_outdoor_response(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate how many degrees each room warms per degree outdoors, as an indicator of poor insulation."""
    return fit_outdoor_response(
        room_readings(read_snapshot(spark, snapshot, "raw_readings"), BOTH_SIDES)
    )


def forecast_room_temperature(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return day-ahead forecasts per room for the last four weeks, and log the forecast and baseline errors."""
    forecasts_df, error_metrics = backtest_forecasts(
        read_snapshot(spark, snapshot, "stored_readings")
    )
    log.info(
        "Mean absolute error: %(forecast_error)s for the forecast, %(baseline_error)s for the baseline",
        error_metrics,
    )
    return forecasts_df


def _exponential_smoothing(means: Column, rate: float) -> Column:
    """Return a struct with the final smoothed ``level`` and, as ``trust``, the inverse one-step mean squared error."""

    def update_state(state: Column, mean: Column) -> Column:
        error = mean - state["level"]
        return struct(
            (state["level"] + rate * error).alias("level"),
            (state["misses"] + error * error).alias("misses"),
        )

    def add_weight(state: Column) -> Column:
        return state.withField(
            "trust", 1 / (state["misses"] / size(means) + _ERROR_FLOOR)
        )

    return aggregate(
        means,
        struct(get(means, 0).alias("level"), lit(0.0).alias("misses")),
        update_state,
        add_weight,
    )
