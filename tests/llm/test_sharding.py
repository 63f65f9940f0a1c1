"""Tests for shard assignment and run-length bin packing, checked against per-item best-fit decreasing."""

import math
import random
import zlib
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from quayside.llm import best_fit
from quayside.llm.queries import document_shards, build_shard_manifest
from quayside.llm.sharding import assign_shards, write_shards
from tests.llm.support import EDGE_CASE_DOCUMENTS, frame, with_clashing_columns
from tests.support import collect, collect_sorted_tuples


def reference_bin_packing(sizes: list[int], capacity: int) -> list[list[int]]:
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            items for items in bins if sum(items) + size <= max(capacity, items[0])
        ]
        if not candidate_bins:
            bins.append([])
        max(
            candidate_bins,
            key=lambda items: min(sum(items), capacity),
            default=bins[-1],
        ).append(size)
    return bins


def assert_contiguous_slots(rows: list[dict]) -> None:
    counts = Counter(row["shard"] for row in rows)
    assert {(row["shard"], row["slot"]) for row in rows} == {
        (shard, slot) for shard, n in counts.items() for slot in range(n)
    }


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40), max_size=120), st.integers(1, 60))
def test_run_length_packing_matches_per_item_reference(sizes, capacity):
    bins = defaultdict(list)
    for run in best_fit.pack_best_fit(list(Counter(sizes).items()), capacity):
        bins[run.bin] += [run.size] * (run.end - run.first)
    assert list(bins.values()) == reference_bin_packing(sizes, capacity)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 500), min_size=1, max_size=60), st.integers(1, 8))
def test_bin_capacity_is_sufficient_and_bounded(sizes, n_bins):
    capacity = best_fit.find_bin_capacity(list(Counter(sizes).items()), n_bins)
    assert len(reference_bin_packing(sizes, capacity)) <= n_bins
    assert capacity <= sum(sizes) / n_bins + max(sizes)


def test_search_tree_stays_balanced():
    tree = None
    for i in range(4096):
        tree = best_fit._insert(tree, (i, i))
    for i in range(3000):
        popped, tree = best_fit._pop_ceiling(tree, (500, 0))
        assert popped == (500 + i, 500 + i)
    assert tree.height <= 1.45 * math.log2(1096 + 2)


def test_fixed_capacity_with_skewed_groups_and_sizes(spark):
    rng = random.Random(0)
    groups = (
        ["hot"] * 600
        + [f"same{n}" for n in range(600)]
        + [f"g{rng.randrange(300)}" for _ in range(600)]
    )
    rows = [
        (n, group, None, None, 7 if n < 1200 else rng.randint(1, 300))
        for n, group in enumerate(groups)
    ]
    assigned = collect(
        assign_shards(frame(spark, rows), col("text"), col("n_chars"), capacity=2000)
    )
    shards = defaultdict(Counter)
    group_sizes = Counter()
    for row in assigned:
        shards[row["shard"]][row["text"]] += row["n_chars"]
        group_sizes[row["text"]] += row["n_chars"]
    packed = [
        sorted(shards[shard].values(), reverse=True) for shard in range(len(shards))
    ]
    assert len(assigned) == len(rows) and packed == reference_bin_packing(
        list(group_sizes.values()), 2000
    )
    assert_contiguous_slots(assigned)


def test_full_corpus(spark, corpus, corpus_documents):
    rows = collect(document_shards(spark, corpus))
    shard_sizes = Counter()
    shards_by_content = defaultdict(set)
    assert sorted(row["doc_id"] for row in rows) == list(corpus_documents)
    for row in rows:
        content = corpus_documents[row["doc_id"]]["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 1,
            zlib.crc32(content),
        )
        shard_sizes[row["shard"]] += row["size"]
        shards_by_content[content].add(row["shard"])
    assert sorted(shard_sizes) == list(range(16)) and max(
        shard_sizes.values()
    ) < 1.01 * min(shard_sizes.values())
    assert all(len(shards) == 1 for shards in shards_by_content.values())
    assert_contiguous_slots(rows)


def test_edge_case_rows(odd_docs):
    rows = collect(build_shard_manifest(odd_docs))
    expected = [
        (doc_id, len((text or "").encode()) + 1)
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert Counter((row["doc_id"], row["size"]) for row in rows) == Counter(expected)
    assert [row["doc_id"] for row in rows if row["shard"] == 0] == [6]
    assert_contiguous_slots(rows)


def test_preserves_columns_and_writes_shards_in_slot_order(spark, tmp_path):
    rows = [
        (n, None if n < 4 else str(n), None, None, None if n % 7 == 0 else 5)
        for n in range(40)
    ]
    docs = with_clashing_columns(frame(spark, rows)).withColumn("Shard", lit("stale"))
    assigned = assign_shards(docs, col("text"), col("n_chars"), shards=3)
    assert assigned.columns == [*docs.columns[:-1], "shard", "slot"]
    write_shards(assigned, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(written, "doc_id", "size") == [
        (n, "my size") for n in range(40)
    ]
    assert written.where(col("text").isNull()).select("shard").distinct().count() == 1
    for part_file in (tmp_path / "shards").glob("shard=*/*.parquet"):
        slots = [
            row["slot"]
            for row in collect(spark.read.parquet(str(part_file)).select("slot"))
        ]
        assert slots == sorted(slots)


def test_empty_corpus(spark, empty_corpus):
    assert collect(document_shards(spark, empty_corpus)) == []
