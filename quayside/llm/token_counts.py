"""Exact token counts for texts of any length, using overlapping chunks.

Encoding a huge text in one call uses a single core and about 100 times the text's size in memory. Such texts are
instead split into overlapping chunks, which are shuffled across the cluster and encoded with offsets. Adjacent
chunks are merged at a boundary that both report as stable.

Why the merge is exact: a tokenizer first splits text into words, scanning left to right with no lookbehind, and
then encodes each word independently. The first chunk starts where the text does, so its words match those of the
full text, except for the last ones, which truncation can change. From any word start that the next chunk shares,
that chunk's words also match the full text, and so on by induction. A boundary is therefore stable if two more
words start after it and its distance from both ends of the chunk exceeds the length of any special token.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import reduce
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    arrow_udf,
    bool_and,
    col,
    count_if,
    explode,
    lead,
    lit,
    map_keys,
    octet_length,
    sequence,
    try_element_at,
    when,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quayside.llm.corpus import doc_key, semi_join_documents, text_or_empty
from quayside.scratch import materialize_with_metrics

_OVERLAP_GROWTH_FACTOR = 4
_CHUNKS_PER_BATCH = 64
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 40
_SPACE_AFTER_WORD_PATTERN = re.compile(r" (?<=\S )")
_SPACE_MARKER = "▁"


def count_tokens(
    docs: DataFrame,
    vocabulary: str,
    folder: str | None = None,
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` (chunks encoded) for each input row.

    ``vocabulary`` is a ``tokenizers`` file (.json) or a ``sentencepiece`` model (.model) in ``folder``, which
    defaults to ``$TOKENIZER_DIR``. No BOS or EOS tokens are added, and nothing is truncated. If two adjacent chunks
    share no stable boundary, e.g. inside a very long word, the document is retried with four times the chunk size
    and overlap, ultimately as a single chunk.

    Null or empty text has zero bytes and zero tokens. Null ids and duplicate rows are preserved, and empty input
    produces an empty result.
    """
    if not 0 < 2 * overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and at most half a chunk.")
    path = Path(folder or os.environ["TOKENIZER_DIR"], vocabulary)
    if path.suffix not in _ENCODERS:
        raise ValueError(f"{path} is neither a .json nor a .model file.")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"suffix": path.suffix, "content": path.read_bytes()}
    )

    @arrow_udf("long")
    def count_unchunked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _get_cached_encoder(tokenizer_bc)
        for texts in batches:
            yield pa.array([encoder.count(text.as_py()) for text in texts], pa.int64())

    text = text_or_empty()
    n_bytes = octet_length(text).cast("long")
    counts = [
        docs.where(n_bytes <= chunk_chars).select(
            col("doc_id").cast("long"),
            n_bytes.alias("n_bytes"),
            count_unchunked(text).alias("n_tokens"),
            lit(1).cast("long").alias("n_chunks"),
        )
    ]
    long_docs = pending = docs.select("doc_id", "text").where(n_bytes > chunk_chars)
    while True:
        chunks = _encode_chunks(
            _split_into_chunks(pending, chunk_chars, overlap_chars),
            tokenizer_bc,
            overlap_chars,
        )
        merged, metrics = materialize_with_metrics(
            _merge_chunk_counts(chunks), failed=count_if(~col("aligned"))
        )
        per_row = merged.where("aligned").withColumn(
            "copy", explode(sequence(lit(1), "copies"))
        )
        counts.append(per_row.select("doc.doc_id", "n_bytes", "n_tokens", "n_chunks"))
        if not metrics["failed"]:
            return reduce(DataFrame.unionByName, counts)
        pending = semi_join_documents(
            long_docs, merged.where(~col("aligned")).select("doc.*")
        )
        chunk_chars = chunk_chars * _OVERLAP_GROWTH_FACTOR
        overlap_chars = overlap_chars * _OVERLAP_GROWTH_FACTOR


def _split_into_chunks(
    docs: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split each text into chunks that extend ``overlap_chars`` past each split point.

    This runs in Python because SQL's substring would rescan the text for every chunk.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, value in enumerate(batch["text"]):
                text = value.as_py()
                split_points = range(0, max(len(text) - overlap_chars, 1), chunk_chars)
                spans = [
                    (max(pos - overlap_chars, 0), pos + chunk_chars + overlap_chars)
                    for pos in split_points
                ]
                for batch_start in range(0, len(spans), _CHUNKS_PER_BATCH):
                    batch_spans = spans[batch_start : batch_start + _CHUNKS_PER_BATCH]
                    yield (
                        batch.drop_columns("text")
                        .take([row_index] * len(batch_spans))
                        .append_column(
                            "start",
                            pa.array([start for start, _ in batch_spans], pa.int64()),
                        )
                        .append_column(
                            "chunk",
                            pa.array([text[start:end] for start, end in batch_spans]),
                        )
                    )

    texts = docs.select(
        doc_key(docs).alias("doc"),
        octet_length("text").cast("long").alias("n_bytes"),
        "text",
    )
    return texts.mapInArrow(
        split_batches,
        "doc struct<doc_id: long, text_hash: long>, n_bytes long, start long, chunk string",
    )


def _encode_chunks(
    chunks: DataFrame, tokenizer_bc: Broadcast, overlap_chars: int
) -> DataFrame:
    """Return each chunk's token count and, for both overlaps, a map of stable boundary offsets to token indices."""
    boundary_map_type = pa.map_(pa.int64(), pa.int64())
    result_type = pa.struct(
        {"n_tokens": pa.int64(), "head": boundary_map_type, "tail": boundary_map_type}
    )

    def encode_chunk(
        encoder: _HuggingFaceEncoder | _SentencePieceEncoder, start: int, chunk: str
    ) -> tuple:
        n_tokens, words = encoder.word_starts(chunk, 2 * overlap_chars)
        stable = [
            word
            for word in words
            if encoder.reach < word[0] < len(chunk) - encoder.reach
        ][:-2]
        head = {
            start + pos: token_index
            for pos, token_index in stable
            if pos < 2 * overlap_chars
        }
        tail = {
            start + pos: token_index
            for pos, token_index in stable
            if pos >= len(chunk) - 2 * overlap_chars
        }
        return n_tokens, list(head.items()), list(tail.items())

    @arrow_udf("struct<n_tokens: long, head: map<long, long>, tail: map<long, long>>")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = _get_cached_encoder(tokenizer_bc)
        for starts, texts in batches:
            yield pa.array(
                [
                    encode_chunk(encoder, start.as_py(), text.as_py())
                    for start, text in zip(starts, texts)
                ],
                result_type,
            )

    encoded = chunks.repartition("doc", "start").withColumn(
        "encoded", encode("start", "chunk")
    )
    return encoded.select("doc", "n_bytes", "start", "encoded.*")


def _merge_chunk_counts(encoded: DataFrame) -> DataFrame:
    """Merge chunk token counts into one total per document.

    ``aligned`` is true if all adjacent chunks share a stable boundary. ``copies`` is the number of times the
    document occurs in the input.
    """
    chunks = encoded.groupBy("doc", "n_bytes", "start").agg(
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in ("n_tokens", "head", "tail")),
    )
    chunk_pairs = chunks.withColumn(
        "next_head", lead("head").over(Window.partitionBy("doc").orderBy("start"))
    )
    boundary = array_min(array_intersect(map_keys("tail"), map_keys("next_head")))
    # Each chunk contributes its tokens before the shared boundary, minus the next chunk's tokens before it.
    net_tokens = try_element_at("tail", boundary) - try_element_at(
        "next_head", boundary
    )
    net_counts = chunk_pairs.withColumn(
        "gain", when(col("next_head").isNull(), col("n_tokens")).otherwise(net_tokens)
    )
    return net_counts.groupBy("doc", "n_bytes", "copies").agg(
        F.sum("gain").alias("n_tokens"),
        F.count("*").alias("n_chunks"),
        bool_and(col("gain").isNotNull()).alias("aligned"),
    )


class _TokenCountCache(dict):
    """Cache of token counts by word, populated lazily and cleared when full."""

    def __init__(self, count: Callable[[str], int]) -> None:
        self._count = count

    def __missing__(self, word: str) -> int:
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        count = self._count(word)
        return (
            self.setdefault(word, count)
            if len(word) <= _MAX_CACHED_WORD_LENGTH
            else count
        )


class _HuggingFaceEncoder:
    """Encoder for a Hugging Face ``tokenizers`` file, treating pre-tokens as words.

    In plain byte-level BPE no pre-token spans a word and the following space, so counts are additive across such
    spaces. For those tokenizers, per-word counts are cached wherever offsets are not needed.
    """

    def __init__(self, content: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.reach = max((len(token.content) for token in added_tokens), default=1)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._ends_words_at_spaces = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip
                or token.rstrip
                or token.single_word
                or " " in token.content
                for token in added_tokens
            )
        )
        self._after_space = _TokenCountCache(lambda word: self._count_whole(f" {word}"))

    def count(self, text: str) -> int:
        if not self._ends_words_at_spaces:
            return self._count_whole(text)
        first, *rest = _SPACE_AFTER_WORD_PATTERN.split(text)
        return self._count_whole(first) + sum(map(self._after_space.__getitem__, rest))

    def word_starts(self, text: str, margin: int) -> tuple[int, list[tuple[int, int]]]:
        """Return the token count and the (offset, token index) of each word within ``margin`` of either end."""
        search_starts = (margin, max(len(text) - 2 * margin, margin))
        matches = [
            _SPACE_AFTER_WORD_PATTERN.search(text, start, len(text) - margin)
            for start in search_starts
        ]
        if not (self._ends_words_at_spaces and all(matches)):
            return self._all_word_starts(text)
        head_end, tail_start = (match.start() for match in matches)
        n_head_tokens, head = self._all_word_starts(text[:head_end])
        n_tail_tokens, tail = self._all_word_starts(text[tail_start:])
        n_before_tail = n_head_tokens + self.count(text[head_end:tail_start])
        return n_before_tail + n_tail_tokens, head + [
            (tail_start + pos, n_before_tail + index) for pos, index in tail
        ]

    def _all_word_starts(self, text: str) -> tuple[int, list[tuple[int, int]]]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        word_ids = encoding.word_ids
        offsets = encoding.offsets
        return len(word_ids), [
            (offsets[i][0], i)
            for i in range(1, len(word_ids))
            if word_ids[i] != word_ids[i - 1]
        ]

    def _count_whole(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))


class _SentencePieceEncoder:
    """Encoder for a ``sentencepiece`` model.

    Words start at runs of spaces. If any vocabulary piece could span such a boundary, none are reported.
    """

    def __init__(self, content: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        self._has_words = not any(
            map(re.compile(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}").search, pieces)
        )
        self.reach = max(map(len, pieces))

    def count(self, text: str) -> int:
        return len(self._model.encode(text))

    def word_starts(self, text: str, margin: int) -> tuple[int, list[tuple[int, int]]]:
        """Return the token count and the (offset, token index) of each word within ``margin`` of either end."""
        encoding = self._model.encode(text, out_type="offset_mapping")
        pieces = encoding["pieces"]
        offsets = encoding["offsets"]
        starts = [
            (offsets[i][0], i)
            for i in range(1, len(pieces))
            if self._has_words
            and pieces[i].startswith(_SPACE_MARKER)
            and not pieces[i - 1].endswith(_SPACE_MARKER)
        ]
        return len(pieces), [
            start for start in starts if not margin <= start[0] < len(text) - margin
        ]


_ENCODERS = {".json": _HuggingFaceEncoder, ".model": _SentencePieceEncoder}


def _get_cached_encoder(
    tokenizer_bc: Broadcast,
) -> _HuggingFaceEncoder | _SentencePieceEncoder:
    """Return the encoder, caching it in the worker's copy of the broadcast value for reuse across tasks."""
    cache = tokenizer_bc.value
    if "encoder" not in cache:
        cache["encoder"] = _ENCODERS[cache["suffix"]](cache["content"])
    return cache["encoder"]
