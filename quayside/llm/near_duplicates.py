"""Near-duplicate detection with bottom-k MinHash sketches.

1. Sketch each document as the k smallest hashes of its shingle set. Identical sets are deduplicated into one node.
2. Build an inverted index from sketch values to nodes, with prefix filtering. Two sketches that pass the similarity
   estimate share enough values that each can omit its most frequent ones, so boilerplate creates no posting lists.
3. Prune indexed nodes that have too many unique shingles to reach the threshold.
4. Compare the members of each posting list with its leader. This resolves a near-duplicate cluster in linear time.
5. Where a posting list still spans several connected components, compare the members outside its largest component
   with all of its members. This finds every edge that the leader comparisons missed.

Comparisons run in tiles of bounded size. Each tile filters candidate pairs by the union-sketch estimate, verifies the
rest on the full sets, and emits only edges that merge components; candidate pairs are never materialized as rows.
Step 5 is quadratic only among documents that have almost no unique text but are still not connected.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    explode,
    first,
    greatest,
    least,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quayside.llm.bottom_k import (
    SimilarityConfig,
    allowed_misses,
    compute_shingle_hashes,
    find_spanning_edges,
)
from quayside.llm.corpus import doc_key, text_or_empty
from quayside.llm.hot_keys import salted_join
from quayside.operators.components import with_connected_component
from quayside.operators.lookup import join_lookup
from quayside.scratch import materialize, materialize_to_parquet


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    shingle_words: int = 5,
    sketch_size: int = 64,
    miss_rate: float = 1e-7,
    block_shingles: int = 100_000,
) -> DataFrame:
    """Group documents into connected components, where an edge is a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``n_shingles``, the component's smallest id as
    ``component_id``, and ``kept``, which is true for the document with that id. Words are split on ASCII whitespace
    and A-Z is lowercased; a text shorter than a shingle forms a single shingle. There are no false positives. A pair
    exactly at the threshold is missed with probability at most ``miss_rate``, and more similar pairs far less often.
    ``block_shingles`` controls the tile size and does not affect the result.

    A null or blank text has no shingles, matches nothing and is kept. Rows with the same id and text get the same
    result. A null id is never a component's smallest, unless all of its ids are null; the text hash then decides
    which document is kept, as it does between equal ids. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    rule = SimilarityConfig(
        exact_threshold,
        shingle_words,
        sketch_size,
        allowed_misses(threshold, sketch_size, miss_rate),
    )

    sketches = materialize(_compute_sketches(docs, rule))
    nodes = materialize(_deduplicate_shingle_sets(sketches))
    index_entries = materialize_to_parquet(
        _build_inverted_index(nodes, rule, block_shingles)
    )
    indexed_nodes = materialize(
        nodes.select("node", "first").join(
            index_entries.select("node").distinct(), "node"
        )
    )
    shingle_sets = materialize(_recompute_shingle_sets(docs, indexed_nodes, rule))

    candidates = materialize(
        _prune_index_entries(
            index_entries.where(col("node") != col("leader")), shingle_sets, rule
        )
    )
    edges = materialize(_link(_assign_leader_tiles(candidates), shingle_sets, rule))
    remaining_tiles = _assign_remaining_tiles(
        with_connected_component(candidates, "node", edges), block_shingles
    )
    edges = edges.unionByName(materialize(_link(remaining_tiles, shingle_sets, rule)))

    components = materialize(with_connected_component(indexed_nodes, "node", edges))
    survivors = _with_group_aggregates(
        components, "component", F.min("first").alias("survivor")
    ).select("node", "survivor")
    resolved_nodes = nodes.join(survivors, "node", "left").withColumn(
        "survivor", coalesce("survivor", "first")["doc"]
    )
    resolved_docs = salted_join(
        sketches, resolved_nodes.select("digest", "n_rows", "survivor"), "digest", "doc"
    )
    survivor = when(col("n_shingles") > 0, col("survivor")).otherwise(col("doc"))
    return resolved_docs.select(
        "doc.*",
        "n_shingles",
        survivor["doc_id"].alias("component_id"),
        (survivor == col("doc")).alias("kept"),
    )


def _compute_sketches(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    result_type = pa.struct(
        {
            "n_shingles": pa.int64(),
            "digest": pa.binary(),
            "sketch": pa.list_(pa.int64()),
        }
    )

    @arrow_udf("struct<n_shingles: long, digest: binary, sketch: array<long>>")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        shingle_sets = (
            compute_shingle_hashes(text.as_py(), rule.shingle_words) for text in texts
        )
        rows = [
            (
                len(hashes),
                xxhash.xxh3_128_digest(hashes),
                hashes[: rule.sketch_size].copy(),
            )
            for hashes in shingle_sets
        ]
        return pa.array(rows, result_type)

    sketches = docs.select(
        doc_key(docs).alias("doc"),
        sketch_texts(text_or_empty().cast("binary")).alias("set"),
    )
    return sketches.select("doc", "set.*")


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct set, with its ``first`` document. Materialize the result for stable node ids."""
    sort_key = struct(col("doc.doc_id").isNull().alias("nameless"), "doc")
    distinct_sets = sketches.groupBy("digest", "n_shingles").agg(
        F.min(sort_key).alias("first"),
        count("*").alias("n_rows"),
        first("sketch").alias("sketch"),
    )
    return distinct_sets.withColumn("node", monotonically_increasing_id())


def _build_inverted_index(
    nodes: DataFrame, rule: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return the posting lists with two or more members, as rows of ``value`` and ``node``.

    Uses prefix filtering: if two sketches share n values, the rarest of those is not among the n - 1 most frequent
    of either. A list's ``leader`` is its most representative member. A node's ``theme`` is its most frequent value,
    which similar nodes tend to share.
    """
    postings = nodes.select("node", explode("sketch").alias("value"))
    shared_values = (
        postings.groupBy("value")
        .agg(count("*").alias("n_rows"))
        .where(col("n_rows") > 1)
    )
    values_by_frequency = (
        salted_join(postings, shared_values, "value", "node")
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("n_rows", "value")))["value"].alias(
                "values"
            ),
            F.sum(log("n_rows")).alias("typical"),
        )
        .join(nodes.select("node", "n_shingles"), "node")
    )
    # A union smaller than the sketch size is known exactly, so the threshold applies directly.
    small_set_overlap = ceil(
        col("n_shingles") * rule.threshold.numerator / rule.threshold.denominator
    )
    min_overlap = least(
        small_set_overlap, lit(rule.sketch_size - rule.allowed_misses)
    ).cast("int")
    prefix_postings = values_by_frequency.where(size("values") >= min_overlap).select(
        "node",
        "typical",
        "n_shingles",
        element_at("values", -1).alias("theme"),
        (col("n_shingles") + rule.sketch_size).alias("weight"),
        explode(F.slice("values", 1, size("values") - min_overlap + 1)).alias("value"),
    )
    entries = _with_group_aggregates(
        materialize(prefix_postings),
        "value",
        max_by("node", "typical").alias("leader"),
        ceil(F.sum("weight") / block_shingles).alias("parts"),
    )
    return entries.where(col("n_rows") > 1).drop("n_rows", "typical")


def _recompute_shingle_sets(
    docs: DataFrame, listed: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Recompute the indexed nodes' shingle sets from text; storing all sets would take as much space as the corpus."""

    @arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                compute_shingle_hashes(text.as_py(), rule.shingle_words)
                for text in texts
            ],
            pa.list_(pa.int64()),
        )

    texts = docs.select(doc_key(docs).alias("doc"), "text")
    indexed_texts = join_lookup(texts, listed.select("first.doc", "node"), ["doc"])
    return indexed_texts.select(
        "node", hash_shingles(col("text").cast("binary")).alias("shingles")
    ).dropDuplicates(["node"])


def _prune_index_entries(
    entries: DataFrame, sets: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Keep the entries of nodes that share at least the threshold fraction of their shingles with other nodes."""
    shingles = sets.select("node", explode("shingles").alias("value"))
    shingle_counts = shingles.groupBy("value").agg(
        F.min("node").alias("node"), count("*").alias("owners")
    )
    unique_counts = (
        shingle_counts.where(col("owners") == 1)
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    shared_count = col("n_shingles") - coalesce("own", lit(0))
    can_reach_threshold = (
        shared_count * rule.threshold.denominator
        >= col("n_shingles") * rule.threshold.numerator
    )
    return (
        entries.join(unique_counts, "node", "left")
        .where(can_reach_threshold)
        .drop("own", "n_shingles")
    )


def _assign_leader_tiles(candidates: DataFrame) -> DataFrame:
    """Assign nodes to tiles that each compare a leader with one block of the members of its posting lists."""
    pairs = candidates.groupBy("leader", "node").agg(F.max("parts").alias("parts"))
    assignments = pairs.select(
        xxhash64("leader", _node_bucket()).alias("tile"),
        "leader",
        explode(array("leader", "node")).alias("node"),
    )
    is_leader = col("node") == col("leader")
    tile_columns = {
        "component": col("node"),
        "is_left": is_leader,
        "is_right": ~is_leader,
    }
    return assignments.withColumns(tile_columns).drop("leader").distinct()


def _assign_remaining_tiles(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Assign tiles for the posting lists that span multiple components.

    An outlier is a member outside such a list's largest component; ``strays_in`` holds the lists where a node is one.
    Nodes are partitioned into blocks by ``theme``, with outliers in separate blocks. A tile is a pair of blocks that
    share a posting list in which one of them has an outlier, and it includes only the nodes in such lists.
    """
    component_counts = candidates.groupBy("value", "component").count()
    list_stats = component_counts.groupBy("value").agg(
        F.sum("count").alias("n_rows"),
        max_by("component", "count").alias("main"),
        count("*").alias("components"),
    )
    members = (
        salted_join(
            candidates, list_stats.where(col("components") > 1), "value", "node"
        )
        .groupBy("node", "component", "theme", "weight")
        .agg(
            collect_list("value").alias("lists"),
            collect_list(when(col("component") != col("main"), col("value"))).alias(
                "strays_in"
            ),
        )
        .withColumn("pool", xxhash64("theme", size("strays_in") > 0))
    )
    pooled = _with_group_aggregates(
        materialize(members),
        "pool",
        ceil(F.sum("weight") / block_shingles).alias("parts"),
    )
    blocks = materialize(pooled.withColumn("block", xxhash64("pool", _node_bucket())))

    outlier_postings = blocks.select(
        col("block").alias("one"), explode("strays_in").alias("value")
    ).distinct()
    block_postings = blocks.select(
        col("block").alias("other"), explode("lists").alias("value")
    ).distinct()
    tiles = (
        outlier_postings.join(block_postings, "value")
        .groupBy(
            least("one", "other").alias("left"), greatest("one", "other").alias("right")
        )
        .agg(collect_set("value").alias("meeting_in"))
        .withColumn("block", explode(array_distinct(array("left", "right"))))
    )
    return (
        blocks.join(tiles, "block")
        .where(arrays_overlap("lists", "meeting_in"))
        .select(
            struct("left", "right").alias("tile"),
            "node",
            "component",
            (col("block") == col("left")).alias("is_left"),
            (col("block") == col("right")).alias("is_right"),
        )
    )


def _link(seats: DataFrame, sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        nodes, *node_attributes = (
            tile[name].to_numpy()
            for name in ("node", "component", "is_left", "is_right")
        )
        shingles = [values.values.to_numpy() for values in tile["shingles"]]
        edges = np.array(
            list(find_spanning_edges(shingles, *node_attributes, rule)), np.int64
        ).reshape(-1, 2)
        return pa.table({"a": nodes[edges[:, 0]], "b": nodes[edges[:, 1]]})

    return (
        seats.join(sets, "node")
        .groupBy("tile")
        .applyInArrow(find_tile_edges, "a long, b long")
    )


def _with_group_aggregates(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    return salted_join(
        rows,
        rows.groupBy(key).agg(count("*").alias("n_rows"), *aggregates),
        key,
        "node",
    )


def _node_bucket() -> Column:
    return pmod(xxhash64("node"), col("parts"))
