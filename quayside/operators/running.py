"""Row numbers, running totals and lag/lead over groups that may be too large for one task.

A standard window sorts each group in a single task. When a group exceeds the skew threshold,
``with_window_columns`` instead range-partitions the rows into blocks, evaluates the window within each block,
and combines the result with the carry from the group's other blocks. Both strategies give the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from quayside.operators.lookup import join_null_safe
from quayside.scratch import materialize
from quayside.session import shuffle_partitions, get_skew_threshold

# Blocks are hash-partitioned across tasks; using several per task evens out collisions.
_BLOCKS_PER_TASK = 4


class BlockwiseWindowFunction(NamedTuple):
    """A window function that can be evaluated per block and then combined across blocks."""

    value: Column
    over_window: Callable[[Column, WindowSpec], Column]
    summarize_block: Callable[[Column, Column], Column]
    add_carry: Callable[[Column, Column], Column]


def exclusive_running_sum(value: Column) -> BlockwiseWindowFunction:
    """Sum the group's preceding rows; 0 for the first row."""
    return BlockwiseWindowFunction(
        value,
        lambda column, window: coalesce(
            F.sum(column).over(_preceding_rows_frame(window)), lit(0)
        ),
        lambda column, sort_key: F.sum(column),
        lambda local, carry: local + coalesce(carry, lit(0)),
    )


def rows_before() -> BlockwiseWindowFunction:
    """Return the zero-based row number within the group, as a 64-bit integer."""
    return exclusive_running_sum(lit(1))


def group_sum(value: Column) -> BlockwiseWindowFunction:
    """Sum over the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return BlockwiseWindowFunction(
        value,
        lambda column, window: F.sum(column).over(window.rowsBetween(*unbounded_frame)),
        lambda column, sort_key: F.sum(column),
        lambda local, carry: coalesce(carry, local),
    )


def exclusive_running_max(value: Column) -> BlockwiseWindowFunction:
    """Return the maximum over the group's preceding rows; null for the first row."""
    return BlockwiseWindowFunction(
        value,
        lambda column, window: F.max(column).over(_preceding_rows_frame(window)),
        lambda column, sort_key: F.max(column),
        greatest,
    )


def lag_value(value: Column) -> BlockwiseWindowFunction:
    """Return the previous row's value; null for a group's first row. Wrap nullable values in a struct."""
    return BlockwiseWindowFunction(
        value, lambda column, window: lag(column).over(window), max_by, coalesce
    )


def lead_value(value: Column) -> BlockwiseWindowFunction:
    """Return the next row's value; null for a group's last row. Wrap nullable values in a struct."""
    return BlockwiseWindowFunction(
        value, lambda column, window: lead(column).over(window), min_by, coalesce
    )


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_count: int | None = None,
    **columns: BlockwiseWindowFunction,
) -> DataFrame:
    """Add window columns, partitioned by ``keys`` and sorted by ascending ``order_by``, which must have no ties.

    Without keys, all rows form one group. ``df`` is evaluated more than once, so materialize it first if it is
    expensive to compute, and pass its ``row_count`` if known.
    """
    if _has_oversized_group(df, keys, df.count() if row_count is None else row_count):
        return _compute_blockwise(df, keys, order_by, columns)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {name: func.over_window(func.value, window) for name, func in columns.items()}
    )


def _has_oversized_group(df: DataFrame, keys: Sequence[str], row_count: int) -> bool:
    skew_threshold = get_skew_threshold(df.sparkSession, row_count)
    if row_count <= skew_threshold or not keys:
        return row_count > skew_threshold
    return (
        not df.groupBy(*keys)
        .agg(count("*").alias("_size"))
        .where(col("_size") > skew_threshold)
        .isEmpty()
    )


def _compute_blockwise(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: dict[str, BlockwiseWindowFunction],
) -> DataFrame:
    block_count = _BLOCKS_PER_TASK * shuffle_partitions(df.sparkSession)
    # Range boundaries are sampled, so materialize the blocks to give both consumers the same partitioning.
    blocks_df = materialize(
        df.repartitionByRange(block_count, *keys, *order_by).withColumn(
            "_block", spark_partition_id()
        )
    )
    summaries_df = blocks_df.groupBy(*keys, "_block").agg(
        *(
            func.summarize_block(func.value, struct(*order_by)).alias(name)
            for name, func in columns.items()
        )
    )
    cross_block_window = Window.partitionBy(*keys).orderBy("_block")
    carry = struct(
        *(
            func.over_window(col(name), cross_block_window).alias(name)
            for name, func in columns.items()
        )
    )
    # Only a block's first and last groups can span other blocks, so at most two rows per block are broadcast.
    carries_df = (
        summaries_df.withColumn("_blocks", count("*").over(Window.partitionBy(*keys)))
        .where(col("_blocks") > 1)
        .select(*keys, "_block", carry.alias("_carry"))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    combined_cols = {
        name: func.add_carry(
            func.over_window(func.value, block_window), col("_carry")[name]
        )
        for name, func in columns.items()
    }
    joined_df = join_null_safe(
        blocks_df, broadcast(carries_df), [*keys, "_block"], "left"
    )
    return joined_df.withColumns(combined_cols).drop("_block", "_carry")


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
