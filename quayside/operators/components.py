"""Connected components of an undirected graph given as an edge list."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from quayside.operators.lookup import join_lookup
from quayside.scratch import materialize, measure, materialize_to_parquet
from quayside.session import get_task_rows

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_connected_component(
    df: DataFrame, node_col: str, edges_df: DataFrame
) -> DataFrame:
    """Add a ``component`` label that two rows share if and only if a path connects their nodes.

    ``edges_df`` has the node columns ``a`` and ``b``. The graph is reduced by randomized contraction (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020): each iteration merges every node into the
    neighbour with the lowest hash, which removes a constant fraction of the nodes regardless of graph topology.
    Once the remaining edges fit in one task, that task resolves them with union-find.
    """
    contractions = []
    remaining_df, edge_count, _ = measure(_deduplicate_edges(edges_df))
    while edge_count > get_task_rows(df.sparkSession):
        contraction_df = materialize(
            _min_neighbour_labels(remaining_df, seed=len(contractions))
        )
        contractions.append(contraction_df)
        remaining_df = materialize_to_parquet(
            _deduplicate_edges(
                _relabel(
                    _relabel(remaining_df, "a", contraction_df), "b", contraction_df
                )
            )
        )
        edge_count = remaining_df.count()
    pairs_df = remaining_df.toDF("_node", "_label")
    labels_df = pairs_df.coalesce(1).mapInArrow(_union_find, pairs_df.schema)
    for contraction_df in reversed(contractions):
        labels_df = _relabel(contraction_df, "_label", labels_df)
    return _relabel(df.withColumn("component", col(node_col)), "component", labels_df)


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    normalized_df = edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return normalized_df.where(col("a") != col("b")).distinct()


def _min_neighbour_labels(edges_df: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), name).alias("hash"), col(name).alias("node"))
        for name in "ab"
    ]
    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("_node"), least(*endpoints).alias("lowest")
    )
    return candidates_df.groupBy("_node").agg(F.min("lowest")["node"].alias("_label"))


def _relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    lookup_df = labels_df.select(
        col("_node").alias(column), col("_label").alias("_new")
    )
    return (
        join_lookup(df, lookup_df, [column], "left")
        .withColumn(column, coalesce("_new", column))
        .drop("_new")
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    schema = None
    for batch in batches:
        schema = batch.schema
        for a, b in zip(*(column.to_pylist() for column in batch.columns)):
            parents[find_root(b)] = find_root(a)
    if parents:
        nodes = list(parents)
        yield pa.record_batch(
            [nodes, [find_root(node) for node in nodes]], schema=schema
        )
