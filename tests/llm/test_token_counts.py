"""Tests comparing token counts merged from overlapping chunks with tokenizing the full text."""

import os
import random
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quayside.llm.queries import VOCABULARY_FILE, token_counts
from quayside.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    frame,
    create_numbered_df,
    generate_text,
)
from tests.support import collect, collect_sorted_tuples

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

# Fragments whose tokenization depends on the surrounding text.
EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    " \n ",
    "\t",
    " ",
    " ",
    "\x1c",
    "\x85",
    "\x00",
    "'s",
    "'ll",
    "'",
    "l",
    "re",
    "<|endoftext|>",
    "<|",
    "|>",
    "endoftext",
    "the",
    "Word",
    "1234567",
    ".",
    "!?",
    "é",
    "é",
    "漢字",
    "。",
    "😀",
]


def make_reference_counter(vocabulary: str):
    path = str(Path(os.environ["TOKENIZER_DIR"], vocabulary))
    if vocabulary.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize(
    "vocabulary", [VOCABULARY_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_reference_on_edge_case_texts(spark, vocabulary):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice([1, 5, 20, 150, 1000])))
        for _ in range(1000)
    ]
    rows = collect_sorted_tuples(
        count_tokens(
            create_numbered_df(spark, texts),
            vocabulary,
            chunk_chars=96,
            overlap_chars=32,
        )
    )
    assert [row[2] for row in rows] == list(
        map(make_reference_counter(vocabulary), texts)
    )
    assert sum(row[3] > 5 for row in rows) > 100


def test_chunk_overlap_widens_to_cover_long_words(spark):
    texts = [
        generate_text(1, 400),
        f"{generate_text(2, 200)} {'ab' * 70} {generate_text(3, 200)}",
        "ab" * 700,
        " " * 700 + "a",
    ]
    rows = collect_sorted_tuples(
        count_tokens(
            create_numbered_df(spark, texts),
            VOCABULARY_FILE,
            chunk_chars=100,
            overlap_chars=40,
        )
    )
    assert [row[2] for row in rows] == list(
        map(make_reference_counter(VOCABULARY_FILE), texts)
    )
    baseline_chunks, long_word_chunks, single_word_chunks, whitespace_chunks = (
        row[3] for row in rows
    )
    assert (
        baseline_chunks > 3 * long_word_chunks > 3
        and single_word_chunks == whitespace_chunks == 1
    )


def test_edge_case_rows(spark, odd_docs):
    reference_count = make_reference_counter(VOCABULARY_FILE)
    counts_df = count_tokens(odd_docs, VOCABULARY_FILE)
    expected = [
        (doc_id, len((text or "").encode()), reference_count(text))
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(
        collect_sorted_tuples(counts_df, "doc_id", "n_bytes", "n_tokens")
    ) == Counter(expected)


def test_long_texts_with_null_and_duplicate_ids(spark):
    rows = [
        (1, generate_text(1, 99)),
        (1, generate_text(1, 99)),
        (1, generate_text(2, 99)),
        (None, generate_text(3, 99)),
        (None, generate_text(4, 99)),
    ]
    counts_df = count_tokens(
        frame(spark, rows), VOCABULARY_FILE, chunk_chars=128, overlap_chars=48
    )
    reference_count = make_reference_counter(VOCABULARY_FILE)
    assert Counter(collect_sorted_tuples(counts_df, "doc_id", "n_tokens")) == Counter(
        (doc_id, reference_count(text)) for doc_id, text in rows
    )


def test_full_corpus(spark, corpus, corpus_documents):
    reference_count = make_reference_counter(VOCABULARY_FILE)
    rows = collect(token_counts(spark, corpus))
    expected = {
        doc_id: reference_count(doc["text"]) for doc_id, doc in corpus_documents.items()
    }
    assert {row["doc_id"]: row["n_tokens"] for row in rows} == expected
    assert all(row["over_limit"] == (row["n_tokens"] > 1024) for row in rows)
    assert any(row["n_chunks"] > 1 for row in rows)


def test_empty_corpus(spark, empty_corpus):
    assert collect(token_counts(spark, empty_corpus)) == []
