"""Tests for the mixing exponent's entropy and epoch constraints and the sampled stream's token budgets."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from quayside.llm.mixing import mix_sources, solve_exponent
from quayside.llm.queries import training_stream
from quayside.session import settings
from tests.llm.support import frame
from tests.support import collect, get_physical_plan

MAX_DOC_TOKENS = 40
SOURCES = ["hot"] * 2000 + ["middle"] * 500 + [None] * 100 + ["rare"] * 40
ROWS = [
    (n, None, None, source, random.Random(n).randint(1, MAX_DOC_TOKENS))
    for n, source in enumerate(SOURCES)
]
TOTALS = [(100, 3), (1000, 1), (100_000, 1)]


def expected_weights(exponent: float) -> list[float]:
    powers = [total**exponent for total, count in TOTALS for _ in range(count)]
    return [power / sum(powers) for power in powers]


def draw(docs, **options) -> list[dict]:
    mixed = mix_sources(docs, tokens=col("n_chars"), block_tokens=4000, **options)
    assert "Python" not in get_physical_plan(mixed)
    return collect(mixed.orderBy("block", "slot"))


@pytest.fixture(scope="module")
def stream(spark):
    return draw(frame(spark, ROWS), target_entropy=1.7, max_epochs=20)


def test_exponent_reaches_target_entropy():
    assert -sum(
        w * math.log2(w)
        for w in expected_weights(solve_exponent(TOTALS, 1000, 1.5, 100))
    ) == pytest.approx(1.5)
    assert solve_exponent(TOTALS, 1000, 0.01, 100) == 1
    assert solve_exponent(TOTALS, 1000, 9, 100) == pytest.approx(0)


def test_max_epochs_takes_precedence_over_target_entropy():
    assert expected_weights(solve_exponent(TOTALS, 100_000, 2.2, 3))[
        0
    ] * 100_000 / 100 == pytest.approx(3)
    with pytest.raises(ValueError, match="epochs"):
        solve_exponent(TOTALS, 1_000_000, None, 3)


def test_weights_are_powers_of_token_shares(stream):
    totals = Counter()
    for *_, source, tokens in ROWS:
        totals[source] += tokens
    powers = {
        source: total ** stream[0]["exponent"] for source, total in totals.items()
    }
    weights = {row["source"]: row["weight"] for row in stream}
    assert weights == {
        source: pytest.approx(power / sum(powers.values()))
        for source, power in powers.items()
    }
    assert -sum(
        weight * math.log2(weight) for weight in weights.values()
    ) == pytest.approx(1.7)


def test_every_block_prefix_matches_source_token_budgets(stream):
    budget = sum(row[-1] for row in ROWS)
    n_blocks = stream[-1]["block"] + 1
    assert n_blocks == math.ceil(budget / 4000)
    for source, weight in {row["source"]: row["weight"] for row in stream}.items():
        for end in range(1, n_blocks + 1):
            sampled_tokens = sum(
                row["n_tokens"]
                for row in stream
                if row["source"] == source and row["block"] < end
            )
            assert (
                abs(sampled_tokens - weight * budget * end / n_blocks) <= MAX_DOC_TOKENS
            )
    block_sizes = Counter(row["block"] for row in stream)
    assert [row["slot"] for row in stream] == [
        slot for size in block_sizes.values() for slot in range(size)
    ]


def test_samples_evenly_within_source_and_reshuffles_each_epoch(stream):
    sample_counts = Counter(row["doc_id"] for row in stream)
    counts_by_source = {
        source: {
            sample_counts[n]
            for n, doc_source in enumerate(SOURCES)
            if doc_source == source
        }
        for source in set(SOURCES)
    }
    assert counts_by_source["hot"] == {0, 1} and min(counts_by_source["rare"]) > 2
    assert all(max(counts) - min(counts) <= 1 for counts in counts_by_source.values())
    first_epoch, second_epoch = (
        [r["doc_id"] for r in stream if (r["source"], r["epoch"]) == ("rare", epoch)]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def test_output_depends_on_seed_but_not_partitioning(spark, stream):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            draw(
                frame(spark, ROWS[::-1]).repartition(5),
                target_entropy=1.7,
                max_epochs=20,
            )
            == stream
        )
    assert draw(frame(spark, ROWS), target_entropy=1.7, max_epochs=20, seed=1) != stream


def test_proportional_mix_samples_each_edge_case_row_once(odd_docs):
    sampled = collect(mix_sources(odd_docs, target_entropy=0))
    expected = [
        (row["doc_id"], row["source"], len((row["text"] or "").split()) + 1)
        for row in collect(odd_docs)
    ]
    assert Counter(
        (row["doc_id"], row["source"], row["n_tokens"]) for row in sampled
    ) == Counter(expected)


def test_empty_corpus(spark, empty_corpus):
    assert collect(training_stream(spark, empty_corpus)) == []
