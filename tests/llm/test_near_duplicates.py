"""Tests comparing near-duplicate groups with a brute-force all-pairs reference."""

import itertools
import random
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import near_duplicates
from quayside.llm.bottom_k import allowed_misses, count_sketch_mismatches
from quayside.llm.near_duplicates import find_near_duplicates
from quayside.llm.queries import near_duplicate_groups
from quayside.session import TASK_ROWS_KEY
from quayside.session import settings as session_settings
from tests.llm.support import frame, create_numbered_df, generate_text, write_corpus
from tests.support import FORCE_SHUFFLE_CONF, collect, collect_sorted_tuples


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force_groups(texts: dict[int, str], threshold_pct: int) -> list[tuple]:
    shingle_sets = {n: set(map(hash, shingles(text))) for n, text in texts.items()}
    parent = {n: n for n in texts}

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for left_id, right_id in itertools.combinations(texts, 2):
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap
        ):
            min_root, max_root = sorted([find_root(left_id), find_root(right_id)])
            parent[max_root] = min_root
    return [
        (n, len(shingle_sets[n]), find_root(n), find_root(n) == n)
        for n in sorted(texts)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@settings(deadline=None, database=None)
@given(*[st.sets(st.integers(-30, 30), min_size=1)] * 2)
def test_sketch_mismatches_are_counted_over_bottom_k_of_union(left_set, right_set):
    left_sketch, right_sketch = (
        np.array((sorted(values) + [2**63 - 1] * 8)[:8])
        for values in (left_set, right_set)
    )
    assert count_sketch_mismatches(left_sketch, right_sketch[None])[0] == len(
        set(sorted(left_set | right_set)[:8]) - (left_set & right_set)
    )


def test_allowed_misses_increase_as_false_negative_rate_decreases():
    assert allowed_misses(1, 64, 1e-7) == 0
    assert (
        0.2 * 64
        < allowed_misses(0.8, 64, 1e-3)
        < allowed_misses(0.8, 64, 1e-7)
        < 0.5 * 64
    )


@pytest.mark.parametrize(
    ("block_shingles", "paths"),
    [(100_000, {}), (3000, FORCE_SHUFFLE_CONF | {TASK_ROWS_KEY: "300"})],
)
def test_matches_brute_force_on_clusters_chains_boilerplate_and_duplicates(
    spark, block_shingles, paths
):
    rng = random.Random(3)
    cluster = [generate_text("family", 120)]
    chain = [generate_text("chain", 80)]
    for _ in range(250):
        cluster.append(
            apply_random_edits(rng.choice(cluster), rng.choice([1, 1, 2, 3]), rng)
        )
    for _ in range(60):
        chain.append(apply_random_edits(chain[-1], 1, rng))
    boilerplate = [
        f"{generate_text('footer', 100)} {generate_text(n, rng.randint(1, 40))}"
        for n in range(150)
    ]
    short_texts = [
        " ".join(rng.choices("aAb", k=rng.randint(1, 12))) for _ in range(150)
    ]
    texts = (
        cluster
        + chain
        + boilerplate
        + short_texts
        + [cluster[7].replace("a", "A").replace(" ", "\n")] * 300
    )
    rng.shuffle(texts)
    with session_settings(spark, paths):
        result = find_near_duplicates(
            create_numbered_df(spark, texts), block_shingles=block_shingles
        )
    assert collect_sorted_tuples(result.drop("text_hash")) == brute_force_groups(
        dict(enumerate(texts)), 80
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(generate_text(n, 104).split()[:n_words])
        for n in range(300)
        for n_words in (104, 89 - n % 2)
    ]
    rows = collect_sorted_tuples(
        find_near_duplicates(create_numbered_df(spark, texts), 0.85), "doc_id", "kept"
    )
    assert [doc_id for doc_id, is_kept in rows if not is_kept] == list(range(1, 600, 4))


def test_template_heavy_pages_are_never_compared(spark):
    texts = [
        f"{generate_text('template', 160)} {generate_text(n, 45)}" for n in range(500)
    ]
    with mock.patch.object(
        near_duplicates, "_link", wraps=near_duplicates._link
    ) as link_spy:
        assert all(
            row["kept"]
            for row in collect(find_near_duplicates(create_numbered_df(spark, texts)))
        )
    assert [call.args[0].count() for call in link_spy.call_args_list] == [0, 0]


def test_full_corpus(spark, corpus, corpus_documents):
    texts = {doc_id: doc["text"] for doc_id, doc in corpus_documents.items()}
    assert collect_sorted_tuples(
        near_duplicate_groups(spark, corpus)
    ) == brute_force_groups(texts, 85)


def test_edge_case_rows(spark, odd_docs):
    extra_rows = [
        (None, generate_text("twin", 65)),
        (20, "É a"),
        (21, "é a"),
        (22, "é\u00a0a"),
        (23, "é\x0bA"),
    ]
    docs = odd_docs.unionByName(frame(spark, extra_rows), allowMissingColumns=True)
    duplicate_of = {
        (8, generate_text("twin", 64)): 7,
        extra_rows[0]: 7,
        extra_rows[4]: 21,
    }
    rows = collect_sorted_tuples(docs, "doc_id", "text")
    expected = [
        (
            row[0],
            len(shingles(row[1])),
            duplicate_of.get(row, row[0]),
            row not in duplicate_of,
        )
        for row in rows
    ]
    assert Counter(
        collect_sorted_tuples(find_near_duplicates(docs).drop("text_hash"))
    ) == Counter(expected)


def test_report_keeps_all_rows_with_min_doc_id(spark, tmp_path):
    documents = [
        (1, generate_text("twin", 64)),
        (1, generate_text("twin", 65)),
        (2, generate_text("twin", 64)),
    ]
    groups = near_duplicate_groups(spark, write_corpus(tmp_path, documents=documents))
    assert collect_sorted_tuples(groups) == [
        (1, 60, 1, True),
        (1, 61, 1, True),
        (2, 60, 1, False),
    ]


def test_empty_corpus(spark, empty_corpus):
    assert collect(near_duplicate_groups(spark, empty_corpus)) == []
