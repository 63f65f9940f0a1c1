"""Models for the foods table: calorie imputation and clustering by nutrient profile."""

from __future__ import annotations

import logging
import sys

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    dayofmonth,
    exp,
    greatest,
    least,
    lit,
    nanvl,
    percentile_approx,
    sqrt,
    var_pop,
    when,
)

from quayside.functions.compare import first_matching_condition
from quayside.functions.numbers import is_finite
from quayside.operators.lookup import with_group_aggregates
from quayside.operators.quantiles import Bounds
from quayside.reports.foods import compute_nutrient_bounds
from quayside.schemas import LOADED_AT, NUTRIENTS
from quayside.scratch import materialize_with_metrics
from quayside.sources.snapshot import read_snapshot

log = logging.getLogger(__name__)

MACRONUTRIENT_COLUMNS = ("total_fat", "carb", "protein")
_HOLDOUT_MODULUS = 5
# Much wider than any real food's calories per gram; only stops extreme outliers from dominating the initial estimate.
_CALORIES_PER_GRAM_BOUNDS = Bounds(0.01, 1000.0)
# Relative residual tolerance for each reweighting iteration; 0.05 corresponds to an error of about 10%.
_TOLERANCES = (0.25, 0.1, 0.05)


def fit_calories(train_df: DataFrame) -> Column:
    """Fit calories as a linear function of fat, carbohydrate and protein, and return the prediction expression.

    Any of the four columns can be off by a factor of up to 1000, and a single such outlier can ruin ordinary
    least squares. The fit therefore starts from the geometric mean of calories per gram and uses iteratively
    reweighted least squares to downweight rows with large residuals. Returns a null expression if there is no
    training data.
    """
    calories = col("calories_total")
    grams = 1 + sum(F.abs(name) for name in MACRONUTRIENT_COLUMNS)
    calories_per_gram = _CALORIES_PER_GRAM_BOUNDS.clamp((1 + F.abs(calories)) / grams)
    train_df, metrics = materialize_with_metrics(
        train_df.select(*MACRONUTRIENT_COLUMNS, calories.cast("double")),
        per_gram=exp(avg(F.log(calories_per_gram))),
    )
    if metrics["per_gram"] is None:
        return lit(None).cast("double")
    prediction = metrics["per_gram"] * grams
    for tolerance in _TOLERANCES:
        scale = 1 + F.abs(calories) + F.abs(prediction)
        robust_weight = exp(-(((calories - prediction) / scale / tolerance) ** 2))
        prediction = _fit_weighted_regression(
            train_df, nanvl(robust_weight / scale**2, lit(0.0))
        )
    return least(greatest(prediction, lit(0.0)), lit(sys.float_info.max))


def impute_calories(foods: DataFrame) -> tuple[DataFrame, dict]:
    """Return predicted calories for every food with finite macronutrients, and the median absolute holdout error.

    ``split`` is ``missing`` if calories are null, ``test`` for foods loaded on every fifth day of the month, and
    ``train`` otherwise.
    """
    split = first_matching_condition(
        {
            "missing": col("calories_total").isNull(),
            "test": dayofmonth(LOADED_AT) % _HOLDOUT_MODULUS == 0,
            "train": lit(True),
        }
    )
    valid_foods = _filter_finite(foods, MACRONUTRIENT_COLUMNS).withColumn(
        "split", split
    )
    predicted = fit_calories(valid_foods.where(col("split") == "train"))
    test_error = when(
        col("split") == "test", F.abs(col("predicted") - col("calories_total"))
    )
    return materialize_with_metrics(
        valid_foods.select(
            "food_id", "split", "calories_total", predicted.alias("predicted")
        ),
        tested=count(test_error),
        median_error=percentile_approx(test_error, 0.5),
    )


def cluster_by_nutrients(
    foods: DataFrame, k: int = 8, max_unexplained: float = 0.3, max_attempts: int = 10
) -> DataFrame:
    """Return the k-means cluster and the distance to its centroid for each food with complete nutrient data.

    Nutrients are clamped and min-max scaled to [0, 1] so that neither outliers nor differences in units dominate.
    K-means can converge to a poor local optimum, so it is run with up to ``max_attempts`` seeds, stopping once the
    fraction of unexplained variance is at most ``max_unexplained``.
    """
    valid_foods = _filter_finite(foods, NUTRIENTS)
    profile = array(
        *(
            _min_max_scale(col(name), bounds)
            for name, bounds in compute_nutrient_bounds(valid_foods).items()
        )
    )
    feature_cols = [col("profile")[i] for i in range(len(NUTRIENTS))]
    points, metrics = materialize_with_metrics(
        valid_foods.select("food_id", profile.alias("profile")),
        squares=count("*") * sum(map(var_pop, feature_cols)),
    )
    if metrics["squares"]:
        vectors = points.withColumn("features", array_to_vector(col("profile")))
        model = _fit_best_kmeans(
            vectors, k, max_unexplained * metrics["squares"], max_attempts
        )
        assigned = model.transform(vectors).drop("features")
    else:
        assigned = points.withColumn("cluster_id", lit(0))
    with_centroids = with_group_aggregates(
        assigned, ["cluster_id"], centre=array(*map(avg, feature_cols))
    )
    distance = sqrt(
        sum((feature - col("centre")[i]) ** 2 for i, feature in enumerate(feature_cols))
    )
    return with_centroids.select("food_id", "cluster_id", distance.alias("distance"))


def impute_food_calories(spark: SparkSession, snapshot: str) -> DataFrame:
    """Predict calories from fat, carbohydrate and protein, and log the holdout error."""
    predictions, metrics = impute_calories(
        read_snapshot(spark, snapshot, "stored_foods")
    )
    log.info(
        "Median absolute error on %(tested)d held-out labels: %(median_error)s calories",
        metrics,
    )
    return predictions


def cluster_foods(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group foods into at most eight clusters by nutrient profile, since the feed provides no categories."""
    return cluster_by_nutrients(read_snapshot(spark, snapshot, "stored_foods"))


def _filter_finite(foods: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    for name in columns:
        foods = foods.where(is_finite(name))
    return foods


def _fit_weighted_regression(train_df: DataFrame, weight: Column) -> Column:
    examples = train_df.withColumns(
        {"features": array_to_vector(array(*MACRONUTRIENT_COLUMNS)), "weight": weight}
    )
    # The tiny regularization term only keeps the normal equations solvable when columns are constant or collinear.
    regression = LinearRegression(
        labelCol="calories_total", weightCol="weight", solver="normal", regParam=1e-8
    )
    model = regression.fit(examples)
    terms = (
        float(coefficient) * col(name)
        for coefficient, name in zip(model.coefficients, MACRONUTRIENT_COLUMNS)
    )
    return model.intercept + sum(terms)


def _min_max_scale(value: Column, bounds: Bounds) -> Column:
    if bounds.low == bounds.high:
        return lit(0.0)
    return (bounds.clamp(value) - bounds.low) / (bounds.high - bounds.low)


def _fit_best_kmeans(
    points: DataFrame, k: int, target_cost: float, max_attempts: int
) -> KMeansModel:
    models = []
    for seed in range(max_attempts):
        models.append(
            KMeans(
                k=k, seed=seed, predictionCol="cluster_id", maxIter=50, tol=1e-3
            ).fit(points)
        )
        if models[-1].summary.trainingCost <= target_cost:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
