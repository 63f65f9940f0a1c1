"""Temperature mixing: sampling a training stream in which large sources are down-weighted.

A source's weight is its share of the tokens raised to an exponent, normalised. An exponent of 1 keeps the
natural mix and 0 weights all sources equally. The exponent is found by bisection. The stream is a sequence of blocks.
In each block, every source gets a token budget proportional to its weight, and the documents are permuted.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from quayside.llm.corpus import doc_key, text_or_empty
from quayside.llm.hot_keys import salted_join, with_cumulative_offset
from quayside.scratch import materialize

# Histogram of (token total, number of sources) pairs. A corpus of n tokens has at most sqrt(2n) distinct totals.
TokenTotals = Sequence[tuple[int, int]]

_DEFAULT_FLATTENING = 0.75
_BISECTION_STEPS = 50


def mix_sources(
    docs: DataFrame,
    *,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    budget_tokens: int | None = None,
    block_tokens: int = 131_072,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document sample. Ordering by ``block`` and ``slot`` gives the training stream.

    The other columns are ``doc_id``, ``text_hash``, ``source``, ``n_tokens``, the zero-based ``epoch``, the source's
    ``weight`` and the ``exponent``. See ``solve_exponent`` for ``target_entropy`` and ``max_epochs``. The budget
    defaults to the corpus size. ``tokens`` defaults to the word count plus one end-of-text token, and is at least 1.

    Each source is read in a new permutation per epoch until its budget is exhausted, so its documents' sample counts
    differ by at most one. It meets its budget, overall and up to any block, to within one document.

    A null source is treated as a separate source, a null text as empty, and null ids pass through. Duplicate rows are
    sampled separately. The result depends on the seed but not on partitioning. Empty input returns no rows.
    """
    token_count = (
        regexp_count(text_or_empty(), lit(r"\S+")) + 1 if tokens is None else tokens
    )
    doc_sizes = materialize(
        docs.select(
            doc_key(docs).alias("doc"),
            struct("source").alias("origin"),
            greatest(token_count.cast("long"), lit(1)).alias("n_tokens"),
        )
    )
    sources = materialize(
        doc_sizes.groupBy("origin").agg(
            F.sum("n_tokens").alias("total"), F.count("*").alias("n_rows")
        )
    )
    totals = sorted(map(tuple, sources.groupBy("total").count().collect())) or [
        (budget_tokens or 1, 1)
    ]
    budget = (
        _normalizing_constant(totals, 1) if budget_tokens is None else budget_tokens
    )
    exponent = solve_exponent(totals, budget, target_entropy, max_epochs)
    source_weights = sources.withColumn(
        "weight", F.pow("total", exponent) / _normalizing_constant(totals, exponent)
    )

    samples = _sample_documents(
        salted_join(
            doc_sizes,
            source_weights.withColumn("budget", col("weight") * budget),
            "origin",
            "doc",
        ),
        seed,
    )
    with_blocks = samples.withColumn(
        "block", floor(col("progress") * math.ceil(budget / block_tokens))
    )
    block_window = Window.partitionBy("block").orderBy(
        xxhash64(lit("slot"), "draw"), "draw", "origin", "progress"
    )
    return with_blocks.select(
        "doc.*",
        "origin.source",
        "n_tokens",
        "epoch",
        "block",
        (row_number().over(block_window) - 1).alias("slot"),
        "weight",
        lit(exponent).alias("exponent"),
    )


def solve_exponent(
    totals: TokenTotals, budget: float, target_entropy: float | None, max_epochs: float
) -> float:
    """Return the largest exponent in [0, 1] whose weights reach ``target_entropy`` bits, subject to ``max_epochs``.

    The target defaults to three quarters of the way from the natural mix's entropy to that of uniform weights. The
    exponent is increased as needed so that no source is read more than ``max_epochs`` times.
    """

    def entropy(exponent: float) -> float:
        normalizer = _normalizing_constant(totals, exponent)
        return -sum(
            count
            * total**exponent
            / normalizer
            * math.log2(total**exponent / normalizer)
            for total, count in totals
        )

    def max_source_epochs(exponent: float) -> float:
        return (
            budget
            * min(totals)[0] ** (exponent - 1)
            / _normalizing_constant(totals, exponent)
        )

    if max_source_epochs(1) > max_epochs:
        raise ValueError(
            f"A budget of {budget} tokens takes more than {max_epochs} epochs of the whole corpus."
        )
    if target_entropy is None:
        target_entropy = entropy(1) + _DEFAULT_FLATTENING * (entropy(0) - entropy(1))
    return _bisect(
        lambda exponent: entropy(exponent) < target_entropy
        and max_source_epochs(exponent) <= max_epochs
    )


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Return the smallest value in [0, 1] that satisfies the monotonic ``predicate``, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _normalizing_constant(totals: TokenTotals, exponent: float) -> float:
    return sum(count * total**exponent for total, count in totals)


def _sample_documents(docs: DataFrame, seed: int) -> DataFrame:
    """Sample documents up to each source's budget, with the fraction of the budget used so far as ``progress``."""
    last_epoch = greatest(ceil(col("budget") / col("total")).cast("int") - 1, lit(0))
    candidates = docs.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    candidates = materialize(
        candidates.withColumn("draw", struct(lit(seed), "epoch", "doc"))
    )
    with_offsets = with_cumulative_offset(
        candidates, "offset", ["origin", "epoch"], col("draw"), col("n_tokens")
    )
    # Position each document at a random token within it. This keeps the budget cutoff unbiased for long documents,
    # and spreads single-document sources across all blocks.
    jitter = pmod(xxhash64(lit("token"), "draw"), 2**30) / 2**30 * col("n_tokens")
    tokens_used = col("epoch") * col("total") + col("offset") + jitter
    return with_offsets.withColumn("progress", try_divide(tokens_used, "budget")).where(
        col("progress") < 1
    )
