"""Top-k and bottom-k selection, globally or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column | str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each group in the given order, with their 1-based rank in ``pos``.

    Each task keeps only its local top ``k`` per group before the shuffle (``TakeOrderedAndProject`` without
    keys, a partial ``WindowGroupLimit`` with them), so a skewed group is never sorted in a single task.
    """
    if not keys:
        df = df.orderBy(*order_by).limit(k)
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("pos", position).where(col("pos") <= k)


def top_and_bottom_k(
    df: DataFrame,
    k: int,
    score: Column,
    tie_break_col: str,
    side_labels: tuple[str, str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` and bottom ``k`` rows of each group, labelled in ``side`` with ``side_labels``.

    Ties are broken by ascending ``tie_break_col`` on both sides. In a small group, a row can appear on both.
    """
    top_df = top_k(df, k, [score.desc(), tie_break_col], keys).withColumn(
        "side", lit(side_labels[0])
    )
    bottom_df = top_k(df, k, [score.asc(), tie_break_col], keys).withColumn(
        "side", lit(side_labels[1])
    )
    return top_df.unionByName(bottom_df)
