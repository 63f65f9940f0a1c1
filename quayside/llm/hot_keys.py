"""A join and a cumulative sum that tolerate key skew. Each uses the same query plan regardless of input size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from quayside.scratch import materialize_with_metrics
from quayside.session import shuffle_partitions

_MIN_ROWS_PER_SALT = 128


def salted_join(df: DataFrame, groups: DataFrame, key: str, salt_col: str) -> DataFrame:
    """Inner-join ``df`` to ``groups``, salting each key that has more rows than the average shuffle partition.

    ``groups`` has one row per key, with the key's row count in ``n_rows``. There are always fewer hot keys than
    shuffle partitions, which bounds the broadcast size. The salt is a hash of ``salt_col``, so a retried task
    sends each row to the same partition.
    """
    groups, metrics = materialize_with_metrics(groups, total=F.sum("n_rows"))
    num_salts = ceil(
        col("n_rows")
        / max(
            (metrics["total"] or 0) / shuffle_partitions(df.sparkSession),
            _MIN_ROWS_PER_SALT,
        )
    )
    hot_keys = broadcast(
        groups.select(key, num_salts.alias("_ways")).where(col("_ways") > 1)
    )

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return (
            input_df.join(hot_keys, key, "left")
            .fillna(1, "_ways")
            .withColumn("_salt", salt)
            .drop("_ways")
        )

    salted_df = add_salt(df, pmod(xxhash64(salt_col), col("_ways")))
    replicated_groups = add_salt(groups, explode(sequence(lit(0), col("_ways") - 1)))
    return salted_df.join(replicated_groups, [key, "_salt"]).drop("_salt")


def with_cumulative_offset(
    df: DataFrame, output_col: str, keys: Sequence[str], order: Column, weight: Column
) -> DataFrame:
    """Add the sum of ``weight`` over the group's preceding rows, ordered pseudo-randomly by a hash of ``order``.

    The hash's leading bits split each group into even ranges. Only the range totals are gathered in a single task,
    and the result does not depend on the number of ranges. Keys must not be null. The input is scanned twice.
    """
    range_bits = shuffle_partitions(df.sparkSession).bit_length()
    order_hash = xxhash64(order)
    bucketed = df.withColumn("_range", shiftright(order_hash, 64 - range_bits))
    range_totals = bucketed.groupBy(*keys, "_range").agg(F.sum(weight).alias("_total"))
    range_starts = range_totals.select(
        *keys,
        "_range",
        _exclusive_running_sum(col("_total"), keys, "_range").alias("_start"),
    )
    offset = col("_start") + _exclusive_running_sum(
        weight, [*keys, "_range"], order_hash, order
    )
    return (
        bucketed.join(range_starts, [*keys, "_range"])
        .withColumn(output_col, offset)
        .drop("_range", "_start")
    )


def _exclusive_running_sum(
    value: Column, keys: Sequence[str], *order: Column | str
) -> Column:
    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(preceding_rows), lit(0))
