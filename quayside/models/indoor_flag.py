"""Classify readings as indoor or outdoor to impute missing or malformed flags.

The classifier is a naive Bayes model on temperatures rounded to whole degrees. The temperature sets the base odds,
which are then adjusted by how that temperature was labelled in the same room and time period: -18 is indoors in a
cold store, and 17 is outdoors on a spring afternoon. Rare combinations are smoothed towards the temperature-only
estimate, so an unseen room has no effect. Training is a single count aggregation over the labelled readings.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    dayofmonth,
    floor,
    hour,
    lit,
    month,
    rint,
    when,
)

from quayside.operators.lookup import join_lookup
from quayside.scratch import materialize, materialize_with_metrics
from quayside.sources.readings import INDOOR, OUTDOOR, parse_readings
from quayside.sources.snapshot import read_snapshot

log = logging.getLogger(__name__)

_FEATURE_SETS = {
    "degree": ["degree"],
    "room": ["degree", "room_id"],
    "time": ["degree", "month", "quarter_of_day"],
}
# Pseudo-count, in readings, given to the coarser estimate when smoothing a finer one.
_PRIOR_WEIGHT = 2.0
_HOLDOUT_MODULUS = 5


def predict_indoor(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Add ``p_indoor`` to the ``unlabelled`` readings, training on the ``side`` column of the ``labelled`` ones."""
    features = {
        "degree": rint("temp"),
        "month": month("noted_at"),
        "quarter_of_day": floor(hour("noted_at") / 6),
    }
    labels = {"indoor": INDOOR, "outdoor": OUTDOOR}
    count_exprs = (
        count_if(col("side") == side).alias(label) for label, side in labels.items()
    )
    feature_counts, class_totals = materialize_with_metrics(
        labelled.withColumns(features).groupBy("room_id", *features).agg(*count_exprs),
        **{label: coalesce(F.sum(label), lit(0)) for label in labels},
    )
    features_df = unlabelled.withColumns(features)
    for feature_set, keys in _FEATURE_SETS.items():
        counts = feature_counts.groupBy(keys).agg(
            *(F.sum(label).alias(f"{feature_set}_{label}") for label in labels)
        )
        features_df = join_lookup(features_df, counts, keys, "left")
    base_odds = _smoothed_odds(
        "degree", lit((class_totals["indoor"] + 1) / (class_totals["outdoor"] + 1))
    )
    odds = (
        _smoothed_odds("room", col("odds"))
        * _smoothed_odds("time", col("odds"))
        / col("odds")
    )
    return features_df.withColumn("odds", base_odds).select(
        *unlabelled.columns, (1 - 1 / (1 + odds)).alias("p_indoor")
    )


def impute_indoor_flags(raw: DataFrame) -> tuple[DataFrame, dict]:
    """Return predictions for the unlabelled and held-out readings, along with holdout error counts.

    Every fifth day of the month is held out entirely to prevent leakage from neighbouring readings.
    """
    readings = materialize(
        parse_readings(raw)
        .dropna(subset=["noted_at", "temp"])
        .select("line_id", "room_id", "noted_at", "temp", "side")
    )
    is_held_out = col("side").isNotNull() & (
        dayofmonth("noted_at") % _HOLDOUT_MODULUS == 0
    )
    needs_prediction = is_held_out | col("side").isNull()
    scored = predict_indoor(
        readings.where(~needs_prediction), readings.where(needs_prediction)
    )
    predicted = when(col("p_indoor") >= 0.5, INDOOR).otherwise(OUTDOOR)
    predictions, metrics = materialize_with_metrics(
        scored.select(
            "line_id",
            is_held_out.alias("held_out"),
            "p_indoor",
            predicted.alias("predicted"),
            "side",
        ),
        held_out=count_if("held_out"),
        wrong=count_if(col("predicted") != col("side")),
    )
    return predictions.drop("side"), metrics


def learn_indoor_flag(spark: SparkSession, snapshot: str) -> DataFrame:
    """Predict indoor or outdoor for readings without a valid flag, and log the holdout error."""
    predictions, metrics = impute_indoor_flags(
        read_snapshot(spark, snapshot, "raw_readings")
    )
    log.info(
        "%(wrong)d of %(held_out)d held-out readings were put on the wrong side",
        metrics,
    )
    return predictions


def _smoothed_odds(feature_set: str, prior_odds: Column) -> Column:
    """Return the indoor-to-outdoor odds from a feature set's counts, smoothed towards the prior odds."""
    indoor = coalesce(f"{feature_set}_indoor", lit(0)) + _PRIOR_WEIGHT * prior_odds / (
        1 + prior_odds
    )
    outdoor = coalesce(f"{feature_set}_outdoor", lit(0)) + _PRIOR_WEIGHT / (
        1 + prior_odds
    )
    return indoor / outdoor
