"""Helpers to run expensive per-row work, such as parsing, exactly once and across all cores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each exactly once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression, so a parse that is both
    filtered on and selected would run twice or more. A generator acts as a barrier to this rewrite. Filters on
    the other columns are still pushed down to the scan.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    computed_struct = struct(*(expr.alias(name) for name, expr in columns.items()))
    return rows.select(*passthrough_cols, inline(array(computed_struct)))


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scanned or materialized DataFrame if it has fewer partitions than there are cores.

    Documents compress well and are slow to parse, so splits sized by bytes on disk can be far too coarse. An
    input with enough partitions is returned unchanged, without a shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )
