"""Helpers for processing a backlog of exports or batches, using a ledger to track which are already processed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from quayside.operators.lookup import join_lookup
from quayside.operators.running import exclusive_running_sum, with_window_columns
from quayside.scratch import measure


def get_pending_rows(
    df: DataFrame,
    ledger: DataFrame,
    batch_col: str,
    sequence_col: str,
    at_most: int | None = None,
) -> tuple[DataFrame, int]:
    """Return the rows of all batches not yet in the ledger, and the number of those batches.

    ``sequence_col`` is an id that increases in arrival order. ``at_most`` limits the result to that many of the
    oldest batches; the rest stay pending for the next call.
    """
    batches = (
        df.groupBy(batch_col)
        .agg(F.min(sequence_col).alias("_start"))
        .join(ledger.select(batch_col), batch_col, "left_anti")
    )
    pending = measure(
        batches if at_most is None else batches.orderBy(batch_col).limit(at_most)
    )
    # This predicate is pushed down to the scan, so older, already processed data is skipped.
    candidate_rows = df.where(
        col(sequence_col) >= pending.frame.select(F.min("_start")).scalar()
    )
    return (
        join_lookup(candidate_rows, pending, [batch_col]).drop("_start"),
        pending.rows,
    )


def with_load_counts(
    entries: DataFrame,
    batch_col: str,
    batch_count: int,
    new_keys: DataFrame,
    rows_before: int,
) -> DataFrame:
    """Add ``inserted`` (new key count) and ``rows_after`` (running table row count) to each ledger entry."""
    insert_counts = new_keys.groupBy(batch_col).agg(count("*").alias("inserted"))
    with_counts = entries.join(insert_counts, batch_col, "left").fillna(0, "inserted")
    with_totals = with_window_columns(
        with_counts,
        [],
        [batch_col],
        batch_count,
        rows_after=exclusive_running_sum(col("inserted")),
    )
    return with_totals.withColumn(
        "rows_after", rows_before + col("rows_after") + col("inserted")
    )
