"""A k-nearest-neighbour quality classifier in a latent semantic space.

A text's features are its hashed words, its character-class trigrams, and the distances at which its word bigrams
repeat. A truncated singular value decomposition of the training examples' TF-IDF matrix gives the latent space
(Deerwester et al., 1990). The example vectors are broadcast, and documents are scored in blocks by exact
brute-force search over all of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    xxhash64,
)

from quayside.llm.corpus import text_or_empty

ACCEPTANCE_THRESHOLD = 0.5

# UTF-8 byte classes: lowercase and non-ASCII letters, uppercase letters, digits, spaces and tabs, line breaks,
# sentence terminators and other punctuation. All remaining bytes form one more class, symbols.
_BYTE_CLASSES = (
    bytes([*range(ord("a"), ord("z") + 1), *range(128, 256)]),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b" \t",
    b"\r\n",
    b".!?",
    b",;:'\"()-",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_FEATURE_GROUP_SIZES = (1024, _NUM_BYTE_CLASSES**3, 32)
_NUM_TERMS = sum(_FEATURE_GROUP_SIZES)
_POWER_ITERATIONS = 6
_DOCS_PER_BLOCK = 128


class KnnQualityModel(NamedTuple):
    """The projection from term frequencies to the latent space, with the embedded training examples and labels."""

    idf: np.ndarray
    centre: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def embed(self, frequencies: np.ndarray) -> np.ndarray:
        """Project each row of term frequencies to a unit vector in the latent space."""
        return _l2_normalize(
            (_l2_normalize(frequencies * self.idf) - self.centre) @ self.basis
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 8192,
    rank: int = 32,
) -> KnnQualityModel:
    """Fit the latent space on the documents that have a 0 or 1 in the ``label_col`` column of ``labels``.

    At most ``max_examples`` documents are sampled, by a hash of their id. This bounds the model size and the data
    collected to the driver, at 3 kB per example. Null ids and null labels are ignored. Duplicate ids count once,
    with the mean of their labels.
    """
    mean_labels = (
        labels.where(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(avg(label_col).alias("label"))
    )
    matched_labels = mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )

    @arrow_udf("binary")
    def pack_term_frequencies(texts: pa.Array) -> pa.Array:
        return pa.array(
            [term_frequencies(text.as_py()).tobytes() for text in texts], pa.binary()
        )

    sample = (
        docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("terms", pack_term_frequencies("text"))
        .groupBy("doc_id", "label")
        .agg(F.min("terms").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    frequencies = np.frombuffer(
        b"".join(sample["terms"].to_pylist()), np.float16
    ).reshape(-1, _NUM_TERMS)
    idf = 1 + np.log((1 + len(sample)) / (1 + np.count_nonzero(frequencies, axis=0)))
    tfidf = np.multiply(frequencies, idf, dtype=np.float32)
    tfidf /= np.sqrt(np.einsum("ij,ij->i", tfidf, tfidf))[:, None]
    centre = tfidf.sum(axis=0) / max(len(sample), 1)
    tfidf -= centre
    basis = _leading_singular_vectors(tfidf, rank)
    examples = _l2_normalize(tfidf @ basis).astype(np.float64)
    return KnnQualityModel(
        idf, centre, basis.astype(np.float64), examples, sample["label"].to_numpy()
    )


def quality_score(
    spark: SparkSession, model: KnnQualityModel, text: Column, n_neighbours: int = 11
) -> Column:
    """Return the weighted fraction, from 0 to 1, of nearest-neighbour votes for label 1. Requires no shuffle.

    The ``n_neighbours`` examples with the highest cosine similarity vote, including any tied with the last. Votes
    are weighted by the cubed similarity, so a few close examples outweigh many distant ones. Null is treated as the
    empty text, which is scored normally. If no example has a positive similarity, or the model has no examples, the
    score is a neutral 0.5. The score depends only on the text, not on ids, duplicate rows or other columns.
    """
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = KnnQualityModel(*broadcast_model.value)
        for texts in batches:
            for start in range(0, len(texts), _DOCS_PER_BLOCK):
                block = np.array(
                    [
                        term_frequencies(doc)
                        for doc in texts.slice(start, _DOCS_PER_BLOCK).to_pylist()
                    ]
                )
                yield pa.array(_predict_knn_scores(local_model, block, n_neighbours))

    return score_batches(coalesce(text, lit("")).cast("binary"))


def term_frequencies(text: bytes) -> np.ndarray:
    """Return square-rooted term frequencies, normalized so the three feature groups weigh the same at any length."""
    word_hashes = np.fromiter(map(zlib.crc32, text.lower().split()), np.int64)
    classes = np.frombuffer(
        (b"\n\n" + text + b"\n").translate(_BYTE_TO_CLASS), np.uint8
    ).astype(np.int16)
    trigrams = (
        classes[:-2] * _NUM_BYTE_CLASSES + classes[1:-1]
    ) * _NUM_BYTE_CLASSES + classes[2:]
    groups = zip(
        (
            word_hashes % _FEATURE_GROUP_SIZES[0],
            trigrams,
            _bigram_repeat_distances(word_hashes),
        ),
        _FEATURE_GROUP_SIZES,
    )
    frequencies = [
        np.bincount(terms, minlength=size) / max(len(terms), 1)
        for terms, size in groups
    ]
    return np.sqrt(np.concatenate(frequencies)).astype(np.float16)


def _bigram_repeat_distances(word_hashes: np.ndarray) -> np.ndarray:
    """Return, per word bigram, the bit length of the distance to its previous occurrence, or 0 if there is none."""
    bigrams = word_hashes[:-1] << 31 ^ word_hashes[1:]
    order = bigrams.argsort(kind="stable")
    distances = np.where(np.diff(bigrams[order]) == 0, np.diff(order), 0)
    return np.append(0, np.frexp(distances)[1])


def _predict_knn_scores(
    model: KnnQualityModel, frequencies: np.ndarray, n_neighbours: int
) -> np.ndarray:
    scores = np.full(len(frequencies), 0.5)
    if not len(model.labels):
        return scores
    similarities = model.embed(frequencies) @ model.examples.T
    kth = max(len(model.labels) - n_neighbours, 0)
    # Allow for rounding: identical examples can get slightly different similarities depending on their matrix position.
    doc_idx, example_idx = np.nonzero(
        similarities >= np.partition(similarities, kth, axis=1)[:, [kth]] - 1e-12
    )
    weights = np.maximum(similarities[doc_idx, example_idx], 0) ** 3
    total = np.bincount(doc_idx, weights, len(scores))
    return np.divide(
        np.bincount(doc_idx, weights * model.labels[example_idx], len(scores)),
        total,
        scores,
        where=total > 0,
    )


def _leading_singular_vectors(matrix: np.ndarray, rank: int) -> np.ndarray:
    """Return the top right singular vectors as columns, by subspace iteration (Halko, Martinsson and Tropp, 2011)."""
    subspace = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], 2 * rank), dtype=np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        subspace = np.linalg.qr(matrix.T @ (matrix @ subspace)).Q
    return subspace @ np.linalg.svd(matrix @ subspace, full_matrices=False).Vh[:rank].T


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
