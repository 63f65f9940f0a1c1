"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language geometry using random indexing" (2016). Every letter has a random
vector of +1 and -1. A trigram's vector is the product of its letters' vectors, each rotated by its position. A
text's profile bundles (sums) its trigram vectors, and a language's prototype bundles its texts' profiles. Signs
are stored as bits, so the product is an XOR.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

from quayside.llm.corpus import text_or_empty

UNDETERMINED_LANGUAGE = "und"

_NUM_CODE_POINTS = 0x110000
_LETTER_BITS = 21
_NGRAMS_PER_BLOCK = 128
_TEXTS_PER_BUNDLE = 512


class LanguagePrototypes(NamedTuple):
    """The learned languages in alphabetical order, and one row of ``vectors`` for each."""

    languages: list[str]
    vectors: np.ndarray


def fit_prototypes(docs: DataFrame, dimensions: int = 2048) -> LanguagePrototypes:
    """Fit one prototype per ``lang`` from the ``text`` column. Only one vector per language is collected to the driver.

    Rows with no language or no letters are ignored, and duplicate rows count each time. The sums are
    integers, so they do not depend on how the rows are partitioned.
    """
    if dimensions < 8 or dimensions % 8:
        raise ValueError("The dimensions must be a positive multiple of 8.")

    def bundle_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cache = _LetterVectorCache(dimensions)
        sums = defaultdict(int)
        for batch in batches:
            for start in range(0, len(batch), _TEXTS_PER_BUNDLE):
                by_language = defaultdict(list)
                for row in batch.slice(start, _TEXTS_PER_BUNDLE).to_pylist():
                    by_language[row["lang"]].append(cache.trigrams(row["text"]))
                for language, doc_trigrams in by_language.items():
                    # Bundling is linear, so a trigram shared by many texts only needs to be encoded once.
                    trigrams, weights = map(np.concatenate, zip(*doc_trigrams))
                    unique_trigrams, inverse = np.unique(trigrams, return_inverse=True)
                    sums[language] += cache.bundle(
                        unique_trigrams, np.bincount(inverse, weights)
                    ).astype(np.int64)
        for language, vector in sums.items():
            if vector.any():
                yield pa.record_batch({"lang": [language], "vector": [vector]})

    labelled = docs.where(col("lang").isNotNull()).select(
        "lang", text_or_empty().alias("text")
    )
    prototypes_df = (
        labelled.mapInArrow(bundle_by_language, "lang string, vector array<long>")
        .select("lang", posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("pos", "value")))["value"])
    )
    vectors = dict(sorted(prototypes_df.collect()))
    return LanguagePrototypes(
        list(vectors),
        np.array(list(vectors.values()), np.float64).reshape(-1, dimensions),
    )


def identify_languages(docs: DataFrame, prototypes: LanguagePrototypes) -> DataFrame:
    """Return ``doc_id``, the nearest language as ``lang_pred``, and its cosine similarity as ``score`` for each row.

    No shuffle is needed. Negative similarities are clipped to 0, and ties are broken alphabetically.
    A text that is null or has no letters gets ``und`` with score 0, as do all texts if there are no prototypes.
    Null ids and duplicate rows pass through.
    """
    languages, vectors = prototypes
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    def find_nearest_language(
        cache: _LetterVectorCache, text: str
    ) -> tuple[str, float]:
        profile = cache.bundle(*cache.trigrams(text))
        if not languages or not profile.any():
            return UNDETERMINED_LANGUAGE, 0.0
        similarities = unit_vectors @ profile / np.linalg.norm(profile)
        return languages[similarities.argmax()], min(max(similarities.max(), 0.0), 1.0)

    @arrow_udf("struct<lang_pred: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = _LetterVectorCache(unit_vectors.shape[1])
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        for texts in batches:
            yield pa.array(
                [find_nearest_language(cache, text.as_py()) for text in texts],
                result_type,
            )

    return docs.select("doc_id", predict(text_or_empty()).alias("found")).select(
        "doc_id", "found.*"
    )


class _LetterVectorCache:
    """Per-task cache of letter vectors. Each is seeded by its code point, so all tasks generate the same vectors."""

    def __init__(self, dimensions: int) -> None:
        self._dimensions = dimensions
        self._row_of = np.full(_NUM_CODE_POINTS, -1, np.int32)
        # Row 0 is the word separator; every non-letter character maps to it.
        self._rotations = self._letter_rotations(ord(" "))

    def trigrams(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct trigrams, weighted by the square root of their count so repeated words do not dominate."""
        rows = self._rows(
            np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        )
        rows = rows[np.append(True, (rows[1:] | rows[:-1]) > 0)].astype(np.int64)
        packed = (
            (rows[:-2] << 2 * _LETTER_BITS) | (rows[1:-1] << _LETTER_BITS) | rows[2:]
        )
        trigrams, counts = np.unique(packed, return_counts=True)
        return trigrams, np.rint(np.sqrt(counts)).astype(np.float32)

    def bundle(self, trigrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the trigram vectors."""
        letter_rows = [
            (trigrams >> pos * _LETTER_BITS) & ((1 << _LETTER_BITS) - 1)
            for pos in range(3)
        ]
        negative_weights = np.zeros(self._dimensions)
        for start in range(0, len(trigrams), _NGRAMS_PER_BLOCK):
            block = slice(start, start + _NGRAMS_PER_BLOCK)
            last, middle, first = (
                self._rotations[pos][rows[block]]
                for pos, rows in enumerate(letter_rows)
            )
            negative_weights += weights[block] @ np.unpackbits(
                first ^ middle ^ last, axis=1
            ).astype(weights.dtype)
        return weights.sum(dtype=np.float64) - 2 * negative_weights

    def _rows(self, code_points: np.ndarray) -> np.ndarray:
        rows = self._row_of[code_points]
        if rows.min() >= 0:
            return rows
        unseen = np.unique(code_points[rows < 0])
        letters = [
            code_point for code_point in unseen.tolist() if chr(code_point).isalpha()
        ]
        self._row_of[unseen] = 0
        self._row_of[letters] = self._rotations.shape[1] + np.arange(len(letters))
        self._rotations = np.concatenate(
            [self._rotations, *map(self._letter_rotations, letters)], axis=1
        )
        return self._row_of[code_points]

    def _letter_rotations(self, code_point: int) -> np.ndarray:
        signs = np.unpackbits(
            np.frombuffer(
                np.random.RandomState(code_point).bytes(self._dimensions // 8), np.uint8
            )
        )
        return np.packbits([[np.roll(signs, pos)] for pos in range(3)], axis=2)
