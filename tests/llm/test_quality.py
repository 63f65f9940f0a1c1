"""Tests for k-NN quality scores: agreement with a per-document reference and accuracy on held-out labels."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from quayside.llm.quality import fit_quality_model, quality_score, term_frequencies
from quayside.llm.queries import quality_scores
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    frame,
    create_numbered_df,
    generate_text,
    write_corpus,
)
from tests.support import collect, read_table_rows, collect_sorted_tuples


def compute_scores(spark, model, docs) -> list[float]:
    scored = docs.select(
        "doc_id", quality_score(spark, model, col("text")).alias("score")
    )
    return [score for _, score in collect_sorted_tuples(scored)]


def test_batched_scores_match_reference_with_capped_training_sample(spark):
    texts = [generate_text(n, 20 + n % 50) for n in range(400)]
    docs = create_numbered_df(spark, texts).coalesce(1)
    model = fit_quality_model(
        docs, frame(spark, [(n, n % 2) for n in range(400)], "labels"), max_examples=150
    )
    assert model.examples.shape == (150, 32)

    def reference_score(text: str) -> float:
        vector = model.embed(term_frequencies(text.encode())[None])[0]
        nearest = sorted(
            (
                (vector @ example, label)
                for example, label in zip(model.examples, model.labels)
            )
        )[-11:]
        return sum(cosine**3 * label for cosine, label in nearest) / sum(
            cosine**3 for cosine, _ in nearest
        )

    assert compute_scores(spark, model, docs) == pytest.approx(
        list(map(reference_score, texts))
    )


def test_predicts_held_out_labels_without_leakage(
    spark, corpus, corpus_documents, tmp_path
):
    rows = {row["doc_id"]: row for row in collect(quality_scores(spark, corpus))}
    assert sorted(rows) == list(corpus_documents)
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows.items()
    )
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(corpus, "labels")
    }
    for expected_label in (0, 1):
        held_out = [
            rows[doc_id]
            for doc_id, label in labels.items()
            if label == expected_label and rows[doc_id]["held_out"]
        ]
        assert np.mean([row["predicted"] == expected_label for row in held_out]) > 0.9

    flipped_labels = [
        (doc_id, 1 - label if rows[doc_id]["held_out"] else label)
        for doc_id, label in labels.items()
    ]
    flipped_corpus = write_corpus(
        tmp_path,
        documents=[(n, doc["text"]) for n, doc in corpus_documents.items()],
        labels=flipped_labels,
    )
    rerun_scores = dict(
        collect_sorted_tuples(quality_scores(spark, flipped_corpus), "doc_id", "score")
    )
    assert rerun_scores == pytest.approx(
        {doc_id: row["score"] for doc_id, row in rows.items()}
    )


def test_score_includes_all_tied_neighbours(spark):
    docs = create_numbered_df(spark, ["the same text"] * 40 + ["!!! ### $$$"] * 40)
    model = fit_quality_model(
        docs, frame(spark, [(n, int(n < 30)) for n in range(80)], "labels")
    )
    assert compute_scores(spark, model, docs) == pytest.approx([0.75] * 40 + [0] * 40)


def test_edge_case_rows(spark, odd_docs):
    labels = frame(
        spark,
        [
            (1, 0),
            (2, 0),
            (4, None),
            (None, 1),
            (6, 1),
            (9, 1),
            (9, 1),
            (10, 1),
            (99, 0),
        ],
        "labels",
    )
    model = fit_quality_model(odd_docs, labels)
    assert list(model.labels) == [0, 0, 1, 1, 1]
    scored = collect_sorted_tuples(
        odd_docs.select("text", quality_score(spark, model, col("text")).alias("vote"))
    )
    assert len(scored) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert (
        dict(scored)[None]
        == dict(scored)[""]
        < 0.5
        < dict(scored)[generate_text("twin", 64)]
    )


def test_no_training_data(spark, empty_corpus):
    docs = create_numbered_df(spark, ["some text", None])
    assert compute_scores(
        spark, fit_quality_model(docs, frame(spark, [], "labels")), docs
    ) == [0.5, 0.5]
    assert collect(quality_scores(spark, empty_corpus)) == []
