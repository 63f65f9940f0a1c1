"""Many-to-one lookup joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quayside.scratch import MeasuredFrame, materialize_with_metrics, measure
from quayside.session import get_broadcast_threshold, get_task_rows, get_skew_threshold

# Approximate minimum number of sampled rows for a key that is large enough to be salted.
_SAMPLE_SIZE = 100


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | MeasuredFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Add the lookup's non-key columns to ``df`` with a null-safe join; ``how`` is inner or left.

    The lookup is materialized and measured first, and broadcast only if it is small. Otherwise both sides are
    shuffled, and each key whose row count exceeds the skew threshold is salted across several tasks.
    """
    measured_lookup = lookup if isinstance(lookup, MeasuredFrame) else measure(lookup)
    if measured_lookup.size_bytes <= get_broadcast_threshold(df.sparkSession):
        return join_null_safe(df, broadcast(measured_lookup.frame), keys, how)
    skewed_keys_df = _find_skewed_keys(df, keys)
    if skewed_keys_df is None:
        return join_null_safe(df, measured_lookup.frame.hint("merge"), keys, how)

    def with_salt_count(input_df: DataFrame) -> DataFrame:
        hashed_df = input_df.withColumn("_hash", xxhash64(*keys))
        return (
            hashed_df.join(broadcast(skewed_keys_df), "_hash", "left")
            .fillna(1, "_ways")
            .drop("_hash")
        )

    # Salt with a row hash rather than a random number so that partitioning is deterministic across task retries.
    salted_df = with_salt_count(df).withColumn(
        "_salt", pmod(xxhash64(*df.columns), col("_ways"))
    )
    replicated_df = with_salt_count(measured_lookup.frame).withColumn(
        "_salt", explode(sequence(lit(0), col("_ways") - 1))
    )
    joined_df = join_null_safe(
        salted_df.drop("_ways"),
        replicated_df.drop("_ways").hint("merge"),
        [*keys, "_salt"],
        how,
    )
    return joined_df.drop("_salt")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row. Unlike a window, this never shuffles a whole group to one task."""
    aggregates_df = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_lookup(df, aggregates_df, keys)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on same-named keys, using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return each skewed key's hash and salt count (``_ways``), estimated from a sample, or None if there is no skew.

    The result is bounded: fewer keys than there are shuffle partitions can exceed the skew threshold.
    """
    spark = df.sparkSession
    fraction = min(1.0, _SAMPLE_SIZE / get_task_rows(spark))
    sample_df = df.select(xxhash64(*keys).alias("_hash")).sample(fraction, seed=0)
    key_counts_df, metrics = materialize_with_metrics(
        sample_df.groupBy("_hash").agg((count("*") / fraction).alias("_rows")),
        total=F.sum("_rows"),
        most=F.max("_rows"),
    )
    skew_threshold = get_skew_threshold(spark, metrics["total"] or 0)
    if (metrics["most"] or 0) <= skew_threshold:
        return None
    return key_counts_df.where(col("_rows") > skew_threshold).select(
        "_hash", ceil(col("_rows") / skew_threshold).alias("_ways")
    )
