"""Tests comparing span deduplication with a sequential single-pass reference implementation."""

import random
from collections import Counter

import pytest

from quayside.llm.queries import span_deduplicated_texts
from quayside.llm.sentence_spans import SpanConfig, remove_repeated_spans
from tests.llm.support import EDGE_CASE_DOCUMENTS, create_numbered_df, generate_text
from tests.support import collect, collect_sorted_tuples


def reference_remove_spans(docs: list[list[str]], config: SpanConfig) -> list[str]:
    def is_long_enough(window: list[str]) -> bool:
        n_words = len("".join(window).split())
        return n_words >= config.enough_words or (
            len(window) >= config.sentences and n_words >= config.min_words
        )

    seen, texts = set(), []
    for sentences in docs:
        removed = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                window = sentences[start:end]
                if is_long_enough(window) and not (
                    is_long_enough(window[1:]) and is_long_enough(window[:-1])
                ):
                    span = tuple(
                        " ".join(sentence.lower().split()) for sentence in window
                    )
                    removed |= set(range(start, end)) if span in seen else set()
                    seen.add(span)
        texts.append(
            "".join(
                sentence for i, sentence in enumerate(sentences) if i not in removed
            )
        )
    return texts


@pytest.mark.parametrize(
    "rule", [SpanConfig(3, 0, 10**6), SpanConfig(3, 8, 12), SpanConfig(1, 0, 1)]
)
def test_matches_sequential_reference(spark, rule):
    rng = random.Random(2)
    base_sentences = [
        "été " * rng.randint(0, 7) + f"s{n}" + rng.choice([".", "!", '?"', "。"])
        for n in range(14)
    ]
    variants = [
        f"{case(sentence)}{separator}"
        for sentence in base_sentences
        for case in (str, str.upper)
        for separator in (" ", "\n", "  \t")
    ]
    docs = [rng.choices(variants, k=rng.randint(0, 14)) for _ in range(200)]
    originals = ["".join(sentences) for sentences in docs]
    rows = sorted(
        collect(remove_repeated_spans(create_numbered_df(spark, originals), rule)),
        key=lambda row: row["doc_id"],
    )
    assert (
        [row["text"] for row in rows] == reference_remove_spans(docs, rule) != originals
    )
    for row, original, sentences in zip(rows, originals, docs):
        removed_offsets = {
            i for span in row["removed"] for i in range(span["start"], span["end"])
        }
        assert row["text"] == "".join(
            character
            for i, character in enumerate(original)
            if i not in removed_offsets
        )
        assert row["n_sentences"] == len(sentences)


def test_keeps_only_first_occurrence_of_duplicate_span(spark):
    many_sentences = generate_text("shared", 56)
    one_sentence = generate_text("run-on", 55).replace(".", "")
    unique_parts = [
        (generate_text(n, 40), generate_text(1000 + n, 40)) for n in range(1, 300)
    ]
    texts = [
        f"{prefix}\n{one_sentence if n % 2 else many_sentences}\n{suffix}"
        for n, (prefix, suffix) in enumerate(unique_parts)
    ]
    cleaned = [
        text
        for _, text in collect_sorted_tuples(
            remove_repeated_spans(create_numbered_df(spark, texts)), "doc_id", "text"
        )
    ]
    assert cleaned == texts[:2] + [
        f"{prefix}\n{suffix}" for prefix, suffix in unique_parts[2:]
    ]


def test_deduplicates_spans_in_unpunctuated_text(spark):
    def generate_unpunctuated_text(seed: str, n_words: int) -> str:
        return generate_text(seed, n_words).replace(".", "")

    unique_parts = [
        (
            generate_unpunctuated_text(f"before{n}", 5 + n),
            generate_unpunctuated_text(f"after{n}", 30),
        )
        for n in range(100)
    ]
    texts = [
        f"{prefix} {generate_unpunctuated_text(f'shared{n % 50}', 51)} {suffix}"
        for n, (prefix, suffix) in enumerate(unique_parts)
    ]
    cleaned = [
        text
        for _, text in collect_sorted_tuples(
            remove_repeated_spans(create_numbered_df(spark, texts)), "doc_id", "text"
        )
    ]
    assert cleaned[:50] == texts[:50]
    for text, original, (prefix, suffix) in zip(
        cleaned[50:], texts[50:], unique_parts[50:], strict=True
    ):
        assert text.startswith(prefix) and text.endswith(suffix)
        assert len(original.split()) - len(text.split()) >= 30


def test_deduplicates_spans_of_one_or_two_repeated_words(spark):
    repetitive_spans = [
        f"{generate_text(f'chant{n}', 1 + n % 2)} " * 60 for n in range(20)
    ]
    unique_parts = [
        (generate_text(f"before{n}", 7), generate_text(f"after{n}", 7))
        for n in range(40)
    ]
    texts = [
        f"{prefix} {span}{suffix}"
        for span, (prefix, suffix) in zip(2 * repetitive_spans, unique_parts)
    ]
    cleaned = [
        text
        for _, text in collect_sorted_tuples(
            remove_repeated_spans(create_numbered_df(spark, texts)), "doc_id", "text"
        )
    ]
    for text, (prefix, suffix) in zip(cleaned[20:], unique_parts[20:], strict=True):
        assert text.startswith(prefix) and text.endswith(suffix)
        assert len(text.split()) <= 20


def test_deduplicates_spans_in_cjk_text(spark):
    def generate_sentences(seed: int) -> str:
        rng = random.Random(seed)
        return "".join(
            "".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(20)) + "。"
            for _ in range(3)
        )

    texts = [
        generate_sentences(1) + generate_sentences(0) + generate_sentences(2),
        generate_sentences(3) + generate_sentences(0) + generate_sentences(4),
    ]
    cleaned = collect_sorted_tuples(
        remove_repeated_spans(create_numbered_df(spark, texts)), "doc_id", "text"
    )
    assert cleaned == [
        (0, texts[0]),
        (1, generate_sentences(3) + generate_sentences(4)),
    ]


@pytest.mark.parametrize(
    ("shared", "least_removed", "most_removed"), [(102, 80, 102), (36, 0, 0)]
)
def test_deduplicates_only_long_spans_in_unpunctuated_cjk_text(
    spark, shared, least_removed, most_removed
):
    # Synthetic text of random Han characters.
    def generate_han_text(seed: str, length: int) -> str:
        return "".join(
            map(chr, random.Random(seed).choices(range(0x4E00, 0x9FA0), k=length))
        )

    unique_parts = [
        (generate_han_text(f"before{n}", 40 + n), generate_han_text(f"after{n}", 60))
        for n in range(40)
    ]
    texts = [
        prefix + generate_han_text(f"shared{n % 20}", shared) + suffix
        for n, (prefix, suffix) in enumerate(unique_parts)
    ]
    cleaned = [
        text
        for _, text in collect_sorted_tuples(
            remove_repeated_spans(create_numbered_df(spark, texts)), "doc_id", "text"
        )
    ]
    assert cleaned[:20] == texts[:20]
    for text, original, (prefix, suffix) in zip(
        cleaned[20:], texts[20:], unique_parts[20:], strict=True
    ):
        assert text.startswith(prefix) and text.endswith(suffix)
        assert least_removed <= len(original) - len(text) <= most_removed


def test_keeps_short_repeated_sentences(spark):
    texts = [
        f"{generate_text(n, 40)} Yes. No. Maybe so. {generate_text(1000 + n, 40)}"
        for n in (1, 2)
    ]
    assert collect_sorted_tuples(
        remove_repeated_spans(create_numbered_df(spark, texts)), "doc_id", "text"
    ) == list(enumerate(texts))


def test_edge_case_rows(odd_docs):
    expected = [
        (doc_id, "" if doc_id == 8 else text)
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(
        collect_sorted_tuples(remove_repeated_spans(odd_docs), "doc_id", "text")
    ) == Counter(expected)


def test_removes_text_of_later_duplicates_in_full_corpus(
    spark, corpus, corpus_documents
):
    cleaned = dict(
        collect_sorted_tuples(span_deduplicated_texts(spark, corpus), "doc_id", "text")
    )
    seen = set()
    for doc_id, doc in corpus_documents.items():
        if doc["text"] in seen and len(doc["text"].split()) >= 30:
            assert not cleaned[doc_id].strip()
        seen.add(doc["text"])
    assert sum(
        cleaned[doc_id] == doc["text"] for doc_id, doc in corpus_documents.items()
    ) > 0.6 * len(cleaned)


def test_empty_corpus(spark, empty_corpus):
    assert collect(span_deduplicated_texts(spark, empty_corpus)) == []
