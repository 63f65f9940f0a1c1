"""Deduplicate to one row per key, chosen by an explicit ordering.

These operators use aggregations rather than windows: each task partially aggregates its rows before the
shuffle, so a skewed key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the earliest row per key (insert-if-absent semantics), with ``aggregates`` over all the key's rows."""
    return _deduplicate(min_by, df, keys, order_by, aggregates)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key (upsert semantics), with ``aggregates`` over all the key's rows."""
    return _deduplicate(max_by, df, keys, order_by, aggregates)


def _deduplicate(
    select_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        select_func(struct(*value_cols), struct(*order_by)).alias("_kept"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return deduplicated_df.select(*keys, "_kept.*", *aggregates).select(
        *df.columns, *aggregates
    )
