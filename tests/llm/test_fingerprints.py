"""Test one-permutation hashing against a reference implementation and exact Jaccard similarity."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)

from quayside.llm.fingerprints import OnePermutationHash, to_hex
from tests.llm.support import frame, create_numbered_df, generate_text
from tests.support import collect, get_physical_plan, collect_sorted_tuples


def reference_fingerprint(hashes: list[int], scheme: OnePermutationHash) -> str:
    minima = {}
    for value in hashes:
        bin_index = (value + 2**63) * scheme.bins // 2**64
        minima[bin_index] = min(value, minima.get(bin_index, value))
    densified = [
        next(minima[probe] for probe in order if probe in minima)
        for order in scheme.probe_orders
    ]
    bits = "".join(f"{value % 2**scheme.bits:0{scheme.bits}b}" for value in densified)
    return f"{int(bits, 2):0{len(bits) // 4}x}"


def jaccard(*texts: str) -> float:
    shingles_a, shingles_b = (
        set(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    )
    return len(shingles_a & shingles_b) / len(shingles_a | shingles_b)


@pytest.mark.parametrize(
    "scheme",
    [OnePermutationHash(), OnePermutationHash(64, 1), OnePermutationHash(8, 32)],
)
def test_binning_densification_and_packing_match_reference(spark, scheme):
    docs_df = create_numbered_df(
        spark,
        [
            generate_text(num_words, num_words)
            for num_words in (1, 4, 5, 6, 30, 200, 2000)
        ],
    )
    words = split("text", " ")
    starts = sequence(lit(1), greatest(size(words) - 4, lit(1)))
    hashes = transform(starts, lambda start: xxhash64(F.slice(words, start, 5)))
    for row in collect(
        docs_df.select(
            hashes.alias("hashes"),
            to_hex(scheme.fingerprint(col("text"))).alias("found"),
        )
    ):
        assert row["found"] == reference_fingerprint(row["hashes"], scheme)


@pytest.mark.parametrize(("bits", "words"), [(1, 400), (4, 400), (4, 16)])
def test_similarity_estimate_is_unbiased(spark, bits, words):
    pairs = [
        [
            f"{generate_text(n, words)} {generate_text(f'{n}{side}', words // 4)}"
            for side in "ab"
        ]
        for n in range(300)
    ]
    scheme = OnePermutationHash(bits=bits)
    similarity = scheme.likeness(
        scheme.fingerprint(col("text")), scheme.fingerprint(col("lang"))
    )
    estimates = collect_sorted_tuples(
        frame(spark, [(n, *pair) for n, pair in enumerate(pairs)]).select(
            "doc_id", similarity.alias("near")
        )
    )
    errors = [
        estimate - jaccard(*pair) for (_, estimate), pair in zip(estimates, pairs)
    ]
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.1


def test_handles_edge_case_rows(odd_docs):
    scheme = OnePermutationHash()
    fingerprints_df = odd_docs.select(
        "text", scheme.fingerprint(col("text")).alias("own")
    )
    rows = collect_sorted_tuples(
        fingerprints_df.withColumn("near", scheme.likeness(col("own"), col("own")))
    )
    distinct = {
        ((text or "").strip(), tuple(fingerprint)) for text, fingerprint, _ in rows
    }
    assert (
        len(distinct)
        == len({text for text, _ in distinct})
        == len({fingerprint for _, fingerprint in distinct})
    )
    assert all(
        len(fingerprint) == 8 and similarity == 1 for _, fingerprint, similarity in rows
    )


def test_ignores_case_and_whitespace_without_python_udfs(spark):
    fingerprint = OnePermutationHash().fingerprint(col("text")).alias("own")
    fingerprints_df = (
        create_numbered_df(spark, ["Éa b c d e f", " éA\tb\nc  D e f "])
        .repartition(2)
        .select(fingerprint)
    )
    assert (
        fingerprints_df.distinct().count() == 1
        and "Python" not in get_physical_plan(fingerprints_df)
    )
    assert collect(create_numbered_df(spark, []).select(fingerprint)) == []


def test_rejects_settings_that_cannot_be_bit_packed():
    for bins, bits in [(100, 4), (128, 3), (8, 4)]:
        with pytest.raises(ValueError):
            OnePermutationHash(bins, bits)
