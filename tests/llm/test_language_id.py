"""Tests for hyperdimensional language profiles: agreement with a reference implementation and held-out accuracy."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from quayside.llm.language_id import identify_languages, fit_prototypes
from quayside.llm.queries import document_languages
from tests.llm.support import EDGE_CASE_DOCUMENTS, frame, create_numbered_df
from tests.support import collect, get_physical_plan, collect_sorted_tuples

DIMENSIONS = 512
TRAINING_ROWS = [
    (1, "The weather is fine, and the other thing is that they think so!", "en"),
    (2, "There is nothing in this that the others would rather have.", "en"),
    (3, "Das Wetter ist schön und die anderen denken sich nichts dabei.", "de"),
    (4, "Погода хорошая, и остальные тоже так думают.", "ru"),
]


def reference_profile(text: str) -> np.ndarray:
    def encode_char(character: str) -> np.ndarray:
        bits = np.unpackbits(
            bytearray(np.random.RandomState(ord(character)).bytes(DIMENSIONS // 8))
        )
        return 1 - 2 * bits.astype(int)

    normalized = re.sub(
        " +", " ", "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
    )
    counts = Counter(zip(normalized, normalized[1:], normalized[2:]))
    trigram_vectors = {
        (a, b, c): np.roll(encode_char(a), 2)
        * np.roll(encode_char(b), 1)
        * encode_char(c)
        for a, b, c in counts
    }
    return sum(
        round(count**0.5) * trigram_vectors[trigram]
        for trigram, count in counts.items()
    )


@pytest.fixture(scope="module")
def prototypes(spark):
    return fit_prototypes(frame(spark, TRAINING_ROWS), DIMENSIONS)


def test_prototypes_equal_sum_of_reference_profiles(prototypes):
    assert prototypes.languages == ["de", "en", "ru"]
    for language, vector in zip(*prototypes):
        assert (
            vector
            == sum(
                reference_profile(text)
                for _, text, lang in TRAINING_ROWS
                if lang == language
            )
        ).all()


def test_score_is_highest_cosine_similarity(spark, prototypes):
    texts = [
        "THEY think that the thing is there",
        "und die denken nichts",
        "они тоже думают",
    ]
    predicted = identify_languages(create_numbered_df(spark, texts), prototypes)
    assert "Exchange" not in get_physical_plan(predicted)
    for (_, language, score), text, expected in zip(
        collect_sorted_tuples(predicted), texts, ["en", "de", "ru"], strict=True
    ):
        profile = reference_profile(text)
        prototype = prototypes.vectors[prototypes.languages.index(expected)]
        assert (language, score) == (
            expected,
            pytest.approx(
                profile
                @ prototype
                / np.linalg.norm(profile)
                / np.linalg.norm(prototype)
            ),
        )


def test_held_out_accuracy(spark, corpus, corpus_documents):
    rows = collect(document_languages(spark, corpus))
    assert sorted(row["doc_id"] for row in rows) == list(corpus_documents)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    is_correct = [
        row["lang_pred"] == corpus_documents[row["doc_id"]]["lang"]
        for row in rows
        if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.97


def test_edge_case_rows(odd_docs):
    rows = collect_sorted_tuples(identify_languages(odd_docs, fit_prototypes(odd_docs)))
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(
        (doc_id, language == "und") for doc_id, language, _ in rows
    ) == Counter(expected)
    assert all(
        score == 0 if language == "und" else 0 <= score <= 1
        for _, language, score in rows
    )


def test_breaks_ties_alphabetically(spark):
    docs = frame(spark, [(1, "same words", "zz"), (2, "same words", "aa")])
    assert collect_sorted_tuples(
        identify_languages(docs, fit_prototypes(docs)), "lang_pred"
    ) == [("aa",), ("aa",)]


def test_no_training_data(spark, empty_corpus):
    docs = create_numbered_df(spark, ["no label"])
    assert collect_sorted_tuples(identify_languages(docs, fit_prototypes(docs))) == [
        (0, "und", 0.0)
    ]
    assert collect(document_languages(spark, empty_corpus)) == []
