"""Detect contextual anomalies: readings that are plausible overall but abnormal for their room and time.

Global clamping cannot detect a cold store that reports 20 degrees. Instead, each sensor gets its own baseline, the
sum of four effects: the feed's level for that side and week, the sensor's offset from it, the sensor's weekly
trend, and its hour-of-day seasonality. Each effect is a median of the residuals from the previous ones, so it is
robust to faults. With few readings an effect shrinks towards zero and the baseline falls back on the coarser ones.
Every reading is therefore scored, though with a wider tolerance where its baseline is less certain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    hour,
    least,
    lit,
    percentile_approx,
    sqrt,
    trunc,
    when,
)

from quayside.functions.numbers import clamp
from quayside.operators.costly import ensure_parallelism
from quayside.operators.lookup import join_lookup, with_group_aggregates
from quayside.operators.quantiles import compute_clamp_bounds
from quayside.scratch import materialize
from quayside.sources.readings import BOTH_SIDES, room_readings
from quayside.sources.snapshot import read_snapshot

_SENSOR_KEYS = ["room_id", "side"]
_EFFECT_GROUP_KEYS = (
    ["side", "week"],
    _SENSOR_KEYS,
    [*_SENSOR_KEYS, "week"],
    [*_SENSOR_KEYS, "hour"],
)
# Number of quantile steps on each side of the median.
_STEPS = 32
# Weight, in readings, of the feed's typical scale when used as a prior for each sensor's scale.
_SCALE_PRIOR_WEIGHT = 8
# Converts the median absolute deviation of Gaussian noise to its standard deviation.
_MAD_TO_SIGMA = 1.4826
# Many sensors report whole degrees, so a scale below this cannot be resolved.
_MIN_SCALE = 0.3


def score_readings(valid_df: DataFrame) -> DataFrame:
    """Return every reading with its ``expected`` value and its signed robust z-score as ``score``."""
    time_cols = {
        "week": trunc(col("noted_at").cast("date"), "week"),
        "hour": hour("noted_at"),
    }
    columns = ["line_id", *_SENSOR_KEYS, "noted_at", "temp"]
    # ``doubt`` is the residual variance relative to the noise variance; each effect adds the variance of its estimate.
    residuals_df = materialize(
        valid_df.select(columns).withColumns(
            {**time_cols, "error": col("temp"), "doubt": lit(1.0)}
        )
    )
    for keys in _EFFECT_GROUP_KEYS:
        fitted_df = with_group_aggregates(
            residuals_df, keys, layer=_shrunk_median(col("error")), n=count("*")
        )
        residual_cols = {
            "error": col("error") - col("layer"),
            "doubt": col("doubt") + 1 / col("n"),
        }
        residuals_df = materialize(
            fitted_df.withColumns(residual_cols).drop("layer", "n")
        )
    sensor_mad_df = residuals_df.groupBy(*_SENSOR_KEYS).agg(
        percentile_approx(F.abs("error"), 0.5).alias("own"), count("*").alias("n")
    )
    with_prior_df = with_group_aggregates(
        materialize(sensor_mad_df), ["side"], typical=percentile_approx("own", 0.5)
    )
    shrunk_mad = (col("n") * col("own") + _SCALE_PRIOR_WEIGHT * col("typical")) / (
        col("n") + _SCALE_PRIOR_WEIGHT
    )
    scales_df = with_prior_df.select(
        *_SENSOR_KEYS,
        greatest(_MAD_TO_SIGMA * shrunk_mad, lit(_MIN_SCALE)).alias("scatter"),
    )
    expected = col("temp") - col("error")
    score = col("error") / col("scatter") / sqrt("doubt")
    return join_lookup(residuals_df, scales_df, _SENSOR_KEYS).select(
        *columns, expected.alias("expected"), score.alias("score")
    )


def find_anomalous_readings(
    valid_df: DataFrame,
    sigmas: float = 5.0,
    plausible_quantiles: tuple[float, float] = (0.005, 0.995),
) -> DataFrame:
    """Return scored readings within the feed's ``plausible_quantiles`` whose absolute score exceeds ``sigmas``."""
    is_plausible = col("temp").between(
        *compute_clamp_bounds(valid_df, "temp", plausible_quantiles)
    )
    return score_readings(valid_df).where(is_plausible & (F.abs("score") > sigmas))


def detect_sensor_faults(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return readings that are plausible overall but anomalous for their sensor, week and hour."""
    return find_anomalous_readings(
        room_readings(
            ensure_parallelism(read_snapshot(spark, snapshot, "raw_readings")),
            BOTH_SIDES,
        )
    )


def _shrunk_median(value: Column) -> Column:
    """Return the value closest to 0 between the two neighbours of the group's median, or 0 for a single reading.

    The quantiles come from a mergeable sketch, which is exact for small groups and bounded for large ones.
    """
    quantiles = percentile_approx(
        value, [step / (2 * _STEPS) for step in range(2 * _STEPS + 1)]
    )
    neighbour_offset = least(F.round(2 * _STEPS / count("*")), lit(_STEPS)).cast("int")
    closest_to_zero = clamp(
        lit(0.0),
        quantiles[_STEPS - neighbour_offset],
        quantiles[_STEPS + neighbour_offset],
    )
    return when(count("*") > 1, closest_to_zero).otherwise(0.0)
