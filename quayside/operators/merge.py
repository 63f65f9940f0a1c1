"""Compute the rows that an insert or upsert must write, without modifying any table.

A batch is deduplicated by key before it is joined to the stored rows, so every join is one-to-one. Only the
key, id and timestamp columns of the stored table are read, in a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from quayside.operators.constraints import raise_on_violations
from quayside.operators.dedup import keep_first, keep_last
from quayside.operators.running import rows_before, with_window_columns
from quayside.schemas import LOADED_AT, TableSpec
from quayside.scratch import materialize_with_metrics


class UpsertPlan(NamedTuple):
    """The rows to upsert, the ordering columns of the first record of each new key, and the upsert's counts."""

    rows: DataFrame
    creators: DataFrame
    offered: int
    inserted: int
    updated: int

    def __str__(self) -> str:
        return f"{self.offered} records offered, {self.inserted} keys inserted, {self.updated} updated"


def get_rows_to_insert(
    stored_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the first batch row for each key that is not already stored (insert-if-absent semantics)."""
    return keep_first(batch_df, keys, order_by).join(
        stored_df.select(*keys), list(keys), "left_anti"
    )


def plan_upsert(
    stored_df: DataFrame,
    batch_df: DataFrame,
    spec: TableSpec,
    order_by: Sequence[str],
    *,
    keep_newer: bool | Column = False,
) -> UpsertPlan:
    """Plan an upsert of one full table row per key in the batch, which must include ``loaded_at``.

    The latest record for a key supplies all values, including nulls. Existing keys keep their surrogate ids, and
    new keys get consecutive ids after the highest stored id, in order of first appearance. Where ``keep_newer``
    is true for the latest record, a stored row that was loaded later is left unchanged. A null key rejects the
    whole batch.
    """
    latest_df = keep_last(
        batch_df,
        spec.key,
        order_by,
        first_seen=F.min(struct(*order_by)),
        _records=count("*"),
    )
    stored_keys_df = stored_df.select(
        *spec.key, spec.surrogate, col(LOADED_AT).alias("_stored_at")
    )
    is_new = col(spec.surrogate).isNull()
    should_write = is_new | (col(LOADED_AT) >= col("_stored_at")) | ~lit(keep_newer)
    required_cols = [name for name in spec.never_null if name != spec.surrogate]
    null_counts = {
        f"null {name}": F.sum(when(col(name).isNull(), col("_records")))
        for name in required_cols
    }
    # A full outer join shuffles no more than a left join, and lets the same pass observe the highest stored id.
    id_observation = Observation()
    joined_df = latest_df.join(stored_keys_df, list(spec.key), "full").observe(
        id_observation, F.max(spec.surrogate).alias("highest")
    )
    staged_df, metrics = materialize_with_metrics(
        joined_df.where(col("_records").isNotNull()),
        offered=F.sum("_records"),
        inserted=count_if(is_new),
        updated=count_if(should_write & ~is_new),
        **null_counts,
    )
    raise_on_violations(spec, {rule: metrics[rule] for rule in null_counts})
    upsert_df = staged_df.where(should_write)
    if metrics["inserted"]:
        upsert_df = fill_surrogate_ids(
            upsert_df,
            spec.surrogate,
            ["first_seen"],
            id_observation.get["highest"] or 0,
            metrics["inserted"],
        )
    first_seen_df = staged_df.where(is_new).select("first_seen.*")
    return UpsertPlan(
        upsert_df.select(*spec.columns),
        first_seen_df,
        metrics["offered"] or 0,
        metrics["inserted"],
        metrics["updated"],
    )


def get_max_surrogate_id(stored_df: DataFrame, surrogate_col: str) -> int:
    """Return the highest stored surrogate id, or 0 for an empty table."""
    return stored_df.agg(coalesce(F.max(surrogate_col), lit(0))).first()[0]


def fill_surrogate_ids(
    df: DataFrame,
    surrogate_col: str,
    order_by: Sequence[str],
    max_id: int,
    missing_count: int,
) -> DataFrame:
    """Assign consecutive ids from ``max_id + 1``, in the given order, to the ``missing_count`` rows with a null id."""
    is_missing_id = col(surrogate_col).isNull()
    numbered_df = with_window_columns(
        df.where(is_missing_id), [], order_by, missing_count, _before=rows_before()
    )
    numbered_df = numbered_df.withColumn(
        surrogate_col, col("_before") + (max_id + 1)
    ).drop("_before")
    return df.where(~is_missing_id).unionByName(numbered_df)
