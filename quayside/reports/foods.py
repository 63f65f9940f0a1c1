"""Reports on the foods table, which is loaded leniently and may contain NaN, infinities and unit errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from quayside.functions.numbers import finite_or_null, is_finite
from quayside.functions.text import equals_ignoring_case, strip
from quayside.operators.quantiles import (
    DEFAULT_TAIL_QUANTILES,
    Bounds,
    compute_group_bounds,
)
from quayside.operators.ranking import top_and_bottom_k
from quayside.schemas import NUTRIENTS
from quayside.sources.snapshot import read_snapshot

# Maps each component nutrient to the total that includes it. A component cannot exceed its total.
_PARENT_NUTRIENTS = {
    "saturated_fat": "total_fat",
    "fiber": "carb",
    "calories_fat": "calories_total",
}


def compute_nutrient_bounds(
    foods: DataFrame, quantiles: tuple[float, float] = DEFAULT_TAIL_QUANTILES
) -> dict[str, Bounds]:
    """Compute the clamping bounds for all seven nutrients in one pass over their finite values."""
    amounts = foods.unpivot([], list(NUTRIENTS), "nutrient", "amount")
    rows = compute_group_bounds(amounts, "amount", ["nutrient"], quantiles).collect()
    return dict.fromkeys(NUTRIENTS, Bounds(None, None)) | {
        name: Bounds(low, high) for name, low, high in rows
    }


def clamp_nutrients(foods: DataFrame) -> DataFrame:
    """Clamp each nutrient to its own percentile bounds. NaN becomes null and infinities become the nearest bound."""
    clamped = (
        finite_or_null(bounds.clamp(col(name))).alias(name)
        for name, bounds in compute_nutrient_bounds(foods).items()
    )
    return foods.select("food_id", *clamped)


def compute_percent_of_daily_values(
    foods: DataFrame, daily_values: DataFrame
) -> DataFrame:
    """Compute each nutrient per serving as a percentage of its latest recommended daily value."""
    amounts = struct(
        *(col(f"{nutrient}_value").alias(nutrient) for nutrient in NUTRIENTS)
    )
    latest = daily_values.select(max_by(amounts, "daily_value_id")).scalar()

    def compute_percent(nutrient: str) -> Column:
        daily_value = col("need")[nutrient]
        return when(
            is_finite(nutrient) & is_finite(daily_value) & (daily_value > 0),
            100 * col(nutrient) / daily_value,
        )

    percentages = (
        compute_percent(nutrient).alias(f"{nutrient}_pct") for nutrient in NUTRIENTS
    )
    return foods.withColumn("need", latest).select(
        "food_id", "name", "mfr", *percentages
    )


def rank_foods_by_nutrient(foods: DataFrame, k: int = 5) -> DataFrame:
    """Return the top and bottom ``k`` foods by amount per 100 grams for each manufacturer and nutrient."""
    serving = col("serving_value")
    foods_in_grams = foods.where(
        equals_ignoring_case(strip("serving_units"), "g")
        & is_finite(serving)
        & (serving > 0)
    )
    amounts = (
        foods_in_grams.unpivot(
            ["mfr", "food_id", "name", "serving_value"],
            list(NUTRIENTS),
            "nutrient",
            "amount",
        )
        .where(is_finite("amount") & (col("amount") >= 0))
        .withColumn("per_100g", 100 * col("amount") / serving)
    )
    ranked = top_and_bottom_k(
        amounts,
        k,
        F.round("per_100g", 6),
        "food_id",
        ("high", "low"),
        ["mfr", "nutrient"],
    )
    return ranked.select(
        "mfr", "nutrient", "side", "pos", "food_id", "name", "per_100g"
    )


def summarize_label_quality(foods: DataFrame) -> DataFrame:
    """Count each manufacturer's labels with an empty name or a missing, negative or inconsistent amount."""
    amounts = [
        finite_or_null(col(name).cast("double"))
        for name in ("calories_total", *NUTRIENTS)
    ]
    exceeds_parent = [
        finite_or_null(col(component).cast("double"))
        > finite_or_null(col(parent).cast("double"))
        for component, parent in _PARENT_NUTRIENTS.items()
    ]
    issue_flags = {
        "nameless": col("name") == "",
        "incomplete": _any_true([amount.isNull() for amount in amounts]),
        "negative": _any_true([amount < 0 for amount in amounts]),
        "inconsistent": _any_true(exceeds_parent),
    }
    summary = (
        foods.withColumns(issue_flags)
        .groupBy("mfr")
        .agg(
            count("*").alias("foods"),
            *(count_if(name).alias(name) for name in issue_flags),
            count_if(~_any_true(list(issue_flags))).alias("sound"),
        )
    )
    return summary.withColumn("sound_share", col("sound") / col("foods"))


def winsorize_food_nutrients(spark: SparkSession, snapshot: str) -> DataFrame:
    """Winsorize each of the seven nutrient columns to limit outliers from unit or decimal point errors."""
    return clamp_nutrients(read_snapshot(spark, snapshot, "stored_foods"))


def food_percent_daily_values(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the percentage of the recommended daily values in one serving of each food."""
    foods, daily_values = (
        read_snapshot(spark, snapshot, name)
        for name in ("stored_foods", "stored_daily_values")
    )
    return compute_percent_of_daily_values(foods, daily_values)


def food_nutrient_extremes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the top and bottom five foods by amount per 100 grams for each manufacturer and nutrient."""
    return rank_foods_by_nutrient(read_snapshot(spark, snapshot, "stored_foods"))


def maker_label_quality(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the number of incomplete or invalid labels per manufacturer."""
    return summarize_label_quality(read_snapshot(spark, snapshot, "stored_foods"))


def _any_true(conditions: list[Column] | list[str]) -> Column:
    """Return whether any condition is true, treating null as false."""
    return greatest(lit(False), *conditions)
