"""Upsert batches of extracted pet or food records. Records with the same ``batch_time`` form a batch.

Upserting batches sequentially leaves the latest record for each key, so any number of batches can be applied
in a single pass.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    isnull,
    lit,
    struct,
    when,
)

from quayside.operators.lookup import join_lookup
from quayside.operators.merge import (
    fill_surrogate_ids,
    get_max_surrogate_id,
    plan_upsert,
)
from quayside.plans.backlog import get_pending_rows, with_load_counts
from quayside.plans.sandbox import create_sandbox_warehouse, sandbox
from quayside.schemas import FOODS, LOADED_AT, PETS, TableSpec
from quayside.scratch import materialize_with_metrics
from quayside.sinks.warehouse import LedgerEntries, Table
from quayside.sources.snapshot import read_snapshot

log = logging.getLogger(__name__)

BATCH_ORDER = ("batch_time", "record_id")
BATCH_LEDGER = TableSpec(
    "batches",
    {
        "batch_time": "timestamp_ntz",
        **dict.fromkeys(("offered", "inserted", "updated", "rows_after"), "bigint"),
    },
)


def filter_valid_batches(batches: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop every batch that contains a record with a null in any key column."""
    null_key_records = batches.where(exists(array(*spec.key), isnull))
    rejected_batches = null_key_records.groupBy("batch_time").agg(
        count("*").alias("keyless")
    )
    return (
        join_lookup(batches, rejected_batches, ["batch_time"], "left")
        .where(col("keyless").isNull())
        .drop("keyless")
    )


def upsert_batches(batches: DataFrame, table: Table) -> int:
    """Upsert the records in batch order and return the input record count, including duplicates."""
    upsert = plan_upsert(table.read(), with_loaded_at(batches), table.spec, BATCH_ORDER)
    table.merge(upsert.rows)
    log.info("%s: %s", table.name, upsert)
    return upsert.offered


def apply_pending_batches(
    batches: DataFrame, table: Table, *, at_most: int | None = None
) -> int:
    """Upsert the oldest batches not yet in the table's ledger and return the number applied.

    Rows and ledger entries are committed together, so each batch is applied atomically and exactly once.
    ``at_most`` limits the number of batches; the next call resumes from the ledger. A late-arriving batch still
    inserts its new keys but does not overwrite newer values.
    """
    target_df = table.read()
    ledger = table.ledger(BATCH_LEDGER)
    pending_rows, batch_count = get_pending_rows(
        batches, ledger, "batch_time", "record_id", at_most
    )
    if not batch_count:
        return 0
    latest_batch_time = ledger.agg(F.max("batch_time")).first()[0]
    is_late = latest_batch_time is not None and col(
        "batch_time"
    ) < _timestamp_ntz_literal(latest_batch_time)
    upsert = plan_upsert(
        target_df,
        with_loaded_at(pending_rows),
        table.spec,
        BATCH_ORDER,
        keep_newer=is_late,
    )
    batch_sizes = pending_rows.groupBy("batch_time").agg(
        count("*").alias("offered"), count_distinct(*table.spec.key).alias("keys")
    )
    entries = with_load_counts(
        batch_sizes, "batch_time", batch_count, upsert.creators, target_df.count()
    )
    updated_count = col("keys") - col("inserted")
    table.merge(
        upsert.rows,
        LedgerEntries(BATCH_LEDGER, entries.withColumn("updated", updated_count)),
    )
    log.info("%s: %d batches, %s", table.name, batch_count, upsert)
    return batch_count


def restore_as_of(
    base_df: DataFrame, batches: DataFrame, moment: datetime.datetime, table: Table
) -> int:
    """Rebuild the table from ``base_df`` and the batches at or before ``moment``, and return its row count."""
    batches_to_replay = with_loaded_at(
        batches.where(col("batch_time") <= _timestamp_ntz_literal(moment))
    )
    upserted_rows = plan_upsert(
        base_df, batches_to_replay, table.spec, BATCH_ORDER
    ).rows
    key_cols = list(table.spec.key)
    return table.replace(
        base_df.join(upserted_rows.select(key_cols), key_cols, "left_anti").unionByName(
            upserted_rows
        )
    )


def assign_surrogate_ids(
    batches: DataFrame, target_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return each record's key and surrogate id, with ``creates`` flagging the first record of each new key."""
    key_cols = list(spec.key)
    distinct_keys = batches.groupBy(key_cols).agg(
        F.min(struct(*BATCH_ORDER)).alias("first_seen")
    )
    is_new = col(spec.surrogate).isNull()
    joined, metrics = materialize_with_metrics(
        distinct_keys.join(
            target_df.select(*key_cols, spec.surrogate), key_cols, "left"
        ),
        new=count_if(is_new),
    )
    with_creator = joined.withColumn(
        "creator", when(is_new, col("first_seen.record_id"))
    )
    with_ids = fill_surrogate_ids(
        with_creator,
        spec.surrogate,
        ["first_seen"],
        get_max_surrogate_id(target_df, spec.surrogate),
        metrics["new"],
    )
    return join_lookup(
        batches.select("record_id", *key_cols), with_ids.drop("first_seen"), key_cols
    ).select(
        "record_id",
        *key_cols,
        spec.surrogate,
        col("record_id").eqNullSafe(col("creator")).alias("creates"),
    )


def with_loaded_at(batches: DataFrame) -> DataFrame:
    """Set ``loaded_at`` to each record's batch time."""
    return batches.withColumn(LOADED_AT, col("batch_time"))


def upsert_pet_batches(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert the snapshot's pet batches, skipping any with a null name, and return the pets table."""
    table = sandbox(spark, snapshot, PETS).table(PETS)
    upsert_batches(
        filter_valid_batches(read_snapshot(spark, snapshot, "pet_batches"), PETS), table
    )
    return table.read()


def upsert_food_batches(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert all of the snapshot's food batches and return the foods table."""
    table = sandbox(spark, snapshot, FOODS).table(FOODS)
    upsert_batches(read_snapshot(spark, snapshot, "food_batches"), table)
    return table.read()


def resume_food_upserts(
    spark: SparkSession, snapshot: str, pause_after: int = 25
) -> DataFrame:
    """Apply the snapshot's food batches in two runs, resuming after ``pause_after`` batches, and return the ledger."""
    table = sandbox(spark, snapshot, FOODS).table(FOODS)
    batches = read_snapshot(spark, snapshot, "food_batches")
    apply_pending_batches(batches, table, at_most=pause_after)
    apply_pending_batches(batches, table)
    return table.ledger(BATCH_LEDGER)


def restore_foods_as_of(
    spark: SparkSession,
    snapshot: str,
    moment: datetime.datetime = datetime.datetime(2024, 3, 15),
) -> DataFrame:
    """Return the snapshot's foods table as of ``moment``, with ``undone`` counting each food's later records."""
    table = create_sandbox_warehouse(spark).table(FOODS)
    batches = read_snapshot(spark, snapshot, "food_batches")
    restore_as_of(
        read_snapshot(spark, snapshot, "stored_foods"), batches, moment, table
    )
    later_batches = batches.where(col("batch_time") > _timestamp_ntz_literal(moment))
    rollback_counts = later_batches.groupBy(*FOODS.key).agg(count("*").alias("undone"))
    return (
        table.read()
        .join(rollback_counts, list(FOODS.key), "left")
        .fillna(0, "undone")
        .select(*FOODS.columns, "undone")
    )


def assign_food_ids(spark: SparkSession, snapshot: str) -> DataFrame:
    """Assign a ``food_id`` to every record in the snapshot's food batches."""
    batches, target_df = (
        read_snapshot(spark, snapshot, name)
        for name in ("food_batches", "stored_foods")
    )
    return assign_surrogate_ids(batches, target_df, FOODS)


def _timestamp_ntz_literal(moment: datetime.datetime) -> Column:
    # Cast from a string because a datetime literal would be interpreted as an instant in the local time zone.
    return lit(moment.isoformat()).cast("timestamp_ntz")
