"""Assign indivisible groups of rows to shards using best-fit-decreasing bin packing.

Spark computes each group's size and a histogram of those sizes. The packing is planned on the driver from the
histogram alone, which has at most sqrt(2n) entries for n bytes of data. Spark then ranks the groups of each size
and joins the ranks to the plan. The result is the same as packing the groups one by one.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
)

from quayside.llm.best_fit import BinAssignment, pack_best_fit, find_bin_capacity
from quayside.llm.hot_keys import salted_join, with_cumulative_offset
from quayside.scratch import materialize

_RANKS_PER_PAGE = 128


def assign_shards(
    df: DataFrame,
    group_key: Column,
    size: Column,
    *,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` in that shard, both consecutive from 0.

    Rows with the same ``group_key`` share a shard. Pass either a ``capacity``, to fill as few shards of that size as
    best fit allows, or a number of ``shards``, to fill them evenly at a tight capacity. A group larger than the
    capacity gets its own shard. Large groups are placed first, so they concentrate in the low-numbered shards. Slots
    are ordered by a hash of the group key and ``doc_id``. All columns go through two shuffles, so pass only those
    that are needed.

    A null key forms a regular group, and a null or negative size counts as 0. Duplicate rows each get a slot.
    Existing ``shard`` or ``slot`` columns are replaced. With few groups the last shards stay empty, and empty input
    returns no rows.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards."
        )
    keyed_rows = materialize(
        df.select(
            struct("*").alias("row"),
            struct(group_key.alias("value")).alias("group"),
            greatest(size.cast("long"), lit(0)).alias("size"),
        )
    )
    groups = materialize(
        keyed_rows.groupBy("group").agg(
            F.sum("size").alias("size"), count("*").alias("n_rows")
        )
    )
    histogram = list(
        zip(*groups.groupBy("size").count().toArrow().to_pydict().values())
    )
    assignments = pack_best_fit(
        histogram, capacity or find_bin_capacity(histogram, shards)
    )
    sharded = materialize(
        salted_join(
            keyed_rows.drop("size"),
            _map_groups_to_shards(groups, assignments),
            "group",
            "row.doc_id",
        )
    )
    with_slots = with_cumulative_offset(
        sharded, "slot", ["shard"], struct("group", "row.doc_id"), lit(1)
    )
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return with_slots.select(*passthrough_columns, "shard", "slot")


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write assigned rows as Parquet under ``output_dir/shard=N``, in slot order. The directory must not exist yet."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _map_groups_to_shards(
    groups: DataFrame, assignments: list[BinAssignment]
) -> DataFrame:
    """Return each group's shard. The join key includes a rank bucket (``page``) to avoid skew on common sizes."""
    columns = {
        name: pa.array(
            [getattr(assignment, name) for assignment in assignments], pa.int64()
        )
        for name in BinAssignment._fields
    }
    pages = sequence(
        floor(col("first") / _RANKS_PER_PAGE), floor((col("end") - 1) / _RANKS_PER_PAGE)
    )
    plan = groups.sparkSession.createDataFrame(pa.table(columns)).withColumn(
        "page", explode(pages)
    )
    ranked = with_cumulative_offset(groups, "rank", ["size"], col("group"), lit(1))
    return (
        ranked.withColumn("page", floor(col("rank") / _RANKS_PER_PAGE))
        .join(plan.hint("merge"), ["size", "page"])
        .where((col("first") <= col("rank")) & (col("rank") < col("end")))
        .select("group", "n_rows", col("bin").cast("int").alias("shard"))
    )
