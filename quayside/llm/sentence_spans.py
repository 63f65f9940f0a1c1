"""Passage deduplication using sliding windows of sentences, as in the C4 corpus (Raffel et al., 2020).

Every span of a few consecutive sentences is hashed, and spans are matched across the corpus by aggregating to the
first occurrence of each hash. Only first occurrences are joined back to their documents, where every other span must
be a duplicate. As a result, even a passage shared by a third of all documents costs only one shuffled row per task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct

from quayside.llm.corpus import doc_key

# A sentence ends at a line break, a full-width terminator, or a terminator and any closing marks before whitespace.
_SENTENCE_END_PATTERN = re.compile(
    r"""[.!?…\n。！？](?:(?<=[\n。！？])\s*|["'”’»)\]]*\s+)"""
)
# Thai, kana and Han characters, which are written without spaces.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff"
_UNSPACED_CHAR_PATTERN = re.compile(f"[{_UNSPACED_SCRIPT_RANGES}]")
_UNSPACED_CHARS_PER_WORD = 2
_WORD_PATTERN = re.compile(r"\S+\s*")
_CHAR_OR_WORD_PATTERN = re.compile(
    rf"(?:[{_UNSPACED_SCRIPT_RANGES}]|[^\s{_UNSPACED_SCRIPT_RANGES}]+)\s*"
)
_HASH_BYTES = 16
_TEXTS_PER_BATCH = 256


class SpanConfig(NamedTuple):
    """Settings for grouping sentences into spans.

    A span normally has ``sentences`` sentences. It is extended until it has ``min_words`` words, because a few very
    short sentences can repeat by chance, and it ends early at ``enough_words``, so that a passage of two long
    sentences is also detected. One span starts and one ends at every sentence. In scripts without spaces, two
    characters count as a word.

    A run of more than ``run_on_words`` words without a terminator, as in a transcript, is split into short sentences
    by content-defined chunking: a boundary follows each word whose hash is no higher than those of its two
    neighbours. A passage is therefore split the same way regardless of its offset in the text or how few distinct
    words it has. In scripts without spaces, a boundary can follow any character, which is hashed together with the next.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30
    run_on_words: int = 50

    def spans(self, word_counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end sentence indices of each span, in text order."""
        count = len(word_counts)
        boundaries = np.arange(count + 1)
        word_offsets = np.cumsum([0, *word_counts])
        ends = np.maximum(
            boundaries + self.sentences,
            word_offsets.searchsorted(word_offsets + self.min_words),
        )
        ends = np.minimum(
            ends, word_offsets.searchsorted(word_offsets + self.enough_words)
        )
        starts = np.minimum(
            boundaries - self.sentences,
            word_offsets.searchsorted(word_offsets - self.min_words, "right") - 1,
        )
        starts = np.maximum(
            starts,
            word_offsets.searchsorted(word_offsets - self.enough_words, "right") - 1,
        )
        forward = (boundaries * (count + 1) + ends)[ends <= count]
        backward = (starts * (count + 1) + boundaries)[starts >= 0]
        return np.divmod(np.union1d(forward, backward), count + 1)


def remove_repeated_spans(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove every sentence in a span that already occurred in a document with a lower id or earlier in the same text.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_sentences``, ``n_removed`` and the
    ``removed`` ranges of the original text in code points. Sentences are compared after normalizing case and
    whitespace, and each includes its trailing whitespace.

    A null text stays null; null and empty texts have no sentences. A text too short for a span is never changed.
    Null ids sort first, and the text hash breaks ties between equal ids. Rows with the same id and text are treated
    as one document and all get the same result. Empty input returns no rows.
    """
    if config.sentences < 1 or config.enough_words < 1:
        raise ValueError("A span needs at least one sentence and one word.")
    ranges_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    result_type = pa.struct(
        {
            "text": pa.string(),
            "n_sentences": pa.int32(),
            "n_removed": pa.int32(),
            "removed": ranges_type,
        }
    )

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            hashes = [
                _span_hashes(text or "", config) for text in batch["text"].to_pylist()
            ]
            span_counts = [len(doc_hashes) for doc_hashes in hashes]
            high, low = np.concatenate(hashes).T
            doc_keys = batch["doc"].take(np.repeat(np.arange(len(batch)), span_counts))
            span_indices = np.concatenate(
                [np.arange(count, dtype=np.int32) for count in span_counts]
            )
            yield pa.record_batch(
                [high, low, *doc_keys.flatten(), span_indices],
                names=["high", "low", "doc_id", "text_hash", "span"],
            )

    def remove_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            rows = zip(
                batch["text"].to_pylist(),
                batch["firsts"].to_numpy(zero_copy_only=False),
            )
            deduplicated = pa.RecordBatch.from_struct_array(
                pa.array([_remove_spans(*row, config) for row in rows], result_type)
            )
            yield deduplicated.add_column(0, "doc_id", batch["doc_id"])

    texts = docs.select(doc_key(docs).alias("doc"), "text")
    first_occurrences = (
        texts.mapInArrow(
            hash_spans, "high long, low long, doc_id long, text_hash long, span int"
        )
        .groupBy("high", "low")
        .agg(F.min(struct("doc_id", "text_hash", "span")).alias("first"))
        .groupBy(struct("first.doc_id", "first.text_hash").alias("doc"))
        .agg(collect_list("first.span").alias("firsts"))
    )
    return (
        texts.join(first_occurrences.hint("merge"), "doc", "left")
        .select("doc.doc_id", "text", "firsts")
        .mapInArrow(
            remove_duplicates,
            "doc_id long, text string, n_sentences int, n_removed int, removed array<struct<start: int, end: int>>",
        )
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _TEXTS_PER_BATCH):
            yield batch.slice(start, _TEXTS_PER_BATCH)


def _split_sentences(
    text: str, config: SpanConfig
) -> tuple[list[int], list[str], list[float]]:
    """Return the sentence boundary offsets (including the final end), the normalized sentences and their word counts."""
    text_start = len(text) - len(text.lstrip())
    sentence_offsets = [
        text_start,
        *(match.end() for match in _SENTENCE_END_PATTERN.finditer(text, text_start)),
    ]
    if sentence_offsets[-1] < len(text):
        sentence_offsets.append(len(text))
    has_unspaced = _UNSPACED_CHAR_PATTERN.search(text)
    boundaries = [text_start]
    sentences = []
    word_counts = []
    for start, end in zip(sentence_offsets, sentence_offsets[1:]):
        words = text[start:end].lower().split()
        n_unspaced = (
            len(_UNSPACED_CHAR_PATTERN.findall(text, start, end)) if has_unspaced else 0
        )
        word_count = len(words) + n_unspaced // _UNSPACED_CHARS_PER_WORD
        if word_count <= config.run_on_words:
            sentences.append(" ".join(words))
            word_counts.append(word_count)
            boundaries.append(end)
            continue
        for clause_end in _find_clause_ends(text, start, end, n_unspaced > 0):
            clause = text[boundaries[-1] : clause_end]
            words = clause.lower().split()
            word_count = len(words)
            if n_unspaced:
                # Count a whitespace-delimited token only in the clause where it ends, so splitting adds no words.
                ends_mid_token = clause_end < end and not clause[-1].isspace()
                word_count += (
                    len(_UNSPACED_CHAR_PATTERN.findall(clause))
                    / _UNSPACED_CHARS_PER_WORD
                    - ends_mid_token
                )
            sentences.append(" ".join(words))
            word_counts.append(word_count)
            boundaries.append(clause_end)
    return boundaries, sentences, word_counts


def _find_clause_ends(text: str, start: int, end: int, has_unspaced: bool) -> list[int]:
    """Return the offsets at which to split a run-on sentence, followed by its end offset."""
    tokens = (_CHAR_OR_WORD_PATTERN if has_unspaced else _WORD_PATTERN).findall(
        text, start, end
    )
    keys = [token.rstrip().lower() for token in tokens]
    if has_unspaced:
        keys = [
            key + next_key if _UNSPACED_CHAR_PATTERN.match(key) else key
            for key, next_key in zip(keys, [*keys[1:], ""])
        ]
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(key.encode()) for key in keys], np.uint64
    )
    token_ends = start + np.cumsum(list(map(len, tokens)))
    return [
        *token_ends[1:-1][hashes[1:-1] <= np.minimum(hashes[:-2], hashes[2:])].tolist(),
        end,
    ]


def _span_hashes(text: str, config: SpanConfig) -> np.ndarray:
    """Return each span's 128-bit hash as two int64s; 64 bits would collide among a large corpus's trillion spans."""
    _, sentences, word_counts = _split_sentences(text, config)
    digests = b"".join(
        [xxhash.xxh3_128_digest(sentence.encode()) for sentence in sentences]
    )
    starts, ends = (
        (indices * _HASH_BYTES).tolist() for indices in config.spans(word_counts)
    )
    hashes = b"".join(
        [xxhash.xxh3_128_digest(digests[start:end]) for start, end in zip(starts, ends)]
    )
    return np.frombuffer(hashes, np.int64).reshape(-1, 2)


def _remove_spans(
    text: str | None, first_occurrences: np.ndarray | None, config: SpanConfig
) -> tuple:
    boundaries, sentences, word_counts = _split_sentences(text or "", config)
    starts, ends = (
        np.delete(indices, [] if first_occurrences is None else first_occurrences)
        for indices in config.spans(word_counts)
    )
    if not len(starts):
        return text, len(sentences), 0, []
    is_duplicate = (
        np.cumsum(
            np.bincount(starts, minlength=len(boundaries))
            - np.bincount(ends, minlength=len(boundaries))
        )
        > 0
    )
    cut_points = [
        boundaries[i] for i in np.flatnonzero(np.diff(is_duplicate, prepend=False))
    ]
    remaining_text = "".join(
        text[start:end]
        for start, end in zip([0, *cut_points[1::2]], [*cut_points[::2], len(text)])
    )
    return (
        remaining_text,
        len(sentences),
        int(is_duplicate.sum()),
        list(zip(cut_points[::2], cut_points[1::2])),
    )
