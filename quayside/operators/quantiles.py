"""Exact quantiles and winsorization.

Spark's ``percentile`` holds every distinct value of a group in the memory of one task. This module instead
counts values with a map-side combine and ranks them with a running sum that splits large groups. Per-task data
therefore stays bounded, whether there are a few thousand distinct values or every value is unique.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from quayside.functions.numbers import clamp, is_finite
from quayside.operators.lookup import join_lookup
from quayside.operators.running import (
    group_sum,
    exclusive_running_sum,
    with_window_columns,
)
from quayside.scratch import measure

# Cleaning clamps to the 5th and 95th percentiles.
DEFAULT_TAIL_QUANTILES = (0.05, 0.95)


class Bounds(NamedTuple):
    """Lower and upper clamp bounds; both are null if the input had no finite values."""

    low: float | None
    high: float | None

    def clamp(self, value: Column) -> Column:
        """Clamp the value to these bounds."""
        return clamp(value, lit(self.low).cast("double"), lit(self.high).cast("double"))


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the ``count`` of finite values and one column per named quantile for each group of ``keys``.

    Quantile q of n values is interpolated linearly at zero-based rank ``q * (n - 1)``. ``weight`` names a
    frequency column that gives the number of values each row represents.
    """
    if not all(0 <= quantile <= 1 for quantile in quantiles.values()):
        raise ValueError(f"Quantiles must lie between 0 and 1: {dict(quantiles)}")
    value = col(value_col).cast("double")
    histogram_df, row_count, _ = measure(
        df.where(is_finite(value))
        .groupBy(*keys, value.alias("_value"))
        .agg((F.sum(weight) if weight else count("*")).alias("_times"))
    )
    frequency = col("_times")
    ranked_df = with_window_columns(
        histogram_df,
        keys,
        ["_value"],
        row_count,
        _below=exclusive_running_sum(frequency),
        _total=group_sum(frequency),
    )
    # Prefilter to the few values near each target rank, because the exact decimal arithmetic is slower.
    rank_filters = (
        f"{quantile}D * (_total - 1) BETWEEN _below - 2 AND _below + _times + 1"
        for quantile in quantiles.values()
    )
    return (
        ranked_df.where(" OR ".join(rank_filters))
        .groupBy(*keys)
        .agg(
            coalesce(F.max("_total"), lit(0)).alias("count"),
            *(
                _interpolate(quantile).alias(name)
                for name, quantile in quantiles.items()
            ),
        )
    )


def compute_clamp_bounds(
    df: DataFrame,
    value_col: str,
    tail_quantiles: tuple[float, float] = DEFAULT_TAIL_QUANTILES,
    weight: str | None = None,
) -> Bounds:
    """Return the exact lower and upper tail quantiles of a whole column."""
    row = exact_quantiles(
        df, value_col, dict(zip(Bounds._fields, tail_quantiles)), weight=weight
    ).first()
    return Bounds(row["low"], row["high"])


def compute_group_bounds(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    tail_quantiles: tuple[float, float] = DEFAULT_TAIL_QUANTILES,
    weight: str | None = None,
) -> DataFrame:
    """Return the exact tail quantiles of each group as ``low`` and ``high``."""
    return exact_quantiles(
        df, value_col, dict(zip(Bounds._fields, tail_quantiles)), keys, weight
    ).drop("count")


def winsorize(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    tail_quantiles: tuple[float, float] = DEFAULT_TAIL_QUANTILES,
    weight: str | None = None,
) -> DataFrame:
    """Clamp a column to its group's tail quantiles, which are added as ``low`` and ``high``. No rows are dropped."""
    if keys:
        with_bounds_df = join_lookup(
            df,
            compute_group_bounds(df, value_col, keys, tail_quantiles, weight),
            keys,
            "left",
        )
    else:
        bounds = compute_clamp_bounds(df, value_col, tail_quantiles, weight)
        with_bounds_df = df.withColumns(
            {
                name: lit(bound).cast("double")
                for name, bound in bounds._asdict().items()
            }
        )
    return with_bounds_df.withColumn(
        value_col, clamp(col(value_col), col("low"), col("high"))
    )


def _interpolate(quantile: float) -> Column:
    # Use decimal arithmetic so that 0.05 * 60 is exactly rank 3; a double could interpolate towards rank 4.
    rank = f"{Decimal(str(quantile)):f}BD * (_total - 1)"
    lower = f"max(if(_below <= floor({rank}), _value, null))"
    upper = f"max(if(_below <= ceil({rank}), _value, null))"
    return expr(f"{lower} + ({upper} - {lower}) * max(double({rank} - floor({rank})))")
