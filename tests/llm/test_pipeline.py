"""End-to-end tests that each pipeline stage is applied to the previous stage's output."""

from collections import Counter

import corpus_pipeline
from quayside.llm.mixing import mix_sources
from tests.llm.support import EDGE_CASE_DOCUMENTS, generate_text, write_corpus
from tests.support import collect, collect_sorted_tuples


def run_stages(spark, docs, corpus: str, output_dir) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, corpus).write.parquet(str(output_dir / name))
        results[name] = docs = spark.read.parquet(str(output_dir / name))
    return results


def ids(docs) -> list[int]:
    return [doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")]


def test_injected_documents_are_dropped_at_expected_stage(spark, tmp_path):
    benchmark_text = generate_text("item", 20)
    clean = [generate_text(n, 100) for n in range(120)]
    low_quality = [
        generate_text(f"junk{n}", 100).upper().replace(" ", "!!! ") for n in range(30)
    ]
    duplicates = [clean[0], f"{clean[1]} more", clean[2].replace(" ", "  ", 1)]
    contaminated = [
        f"{generate_text(f'leak{n}', 80)} {benchmark_text}" for n in range(3)
    ]
    texts = clean + contaminated + duplicates + low_quality
    rows = [
        (n, text, "en", "hot" if n % 6 else "rare", len(text))
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n < 126)) for n in range(0, len(rows), 2)]
    corpus = write_corpus(
        tmp_path / "corpus",
        documents=rows,
        labels=labels,
        benchmark=[(0, benchmark_text)],
    )

    results = run_stages(
        spark, spark.read.parquet(f"{corpus}/documents.parquet"), corpus, tmp_path
    )
    assert collect_sorted_tuples(results["quality"]) == rows[:126]
    assert collect_sorted_tuples(results["near_dedup"]) == rows[:123]
    assert collect_sorted_tuples(results["decontamination"]) == rows[:120]
    assert collect_sorted_tuples(results["mixing"]) == [
        rows[n] for n in ids(mix_sources(results["decontamination"]))
    ]
    assert (
        Counter(
            source for (source,) in collect_sorted_tuples(results["mixing"], "source")
        )["rare"]
        > 30
    )
    assert ids(results["sharding"]) == ids(results["mixing"])


def test_preserves_columns_of_edge_case_rows(spark, odd_docs, tmp_path):
    corpus = write_corpus(
        tmp_path / "corpus", benchmark=[(0, generate_text("one", 20))]
    )
    *filtered, mixed, sharded = run_stages(spark, odd_docs, corpus, tmp_path).values()
    assert all(result.dtypes == odd_docs.dtypes for result in [*filtered, mixed])
    deduplicated = {row for row in EDGE_CASE_DOCUMENTS if row[0] != 8}
    decontaminated = {row for row in deduplicated if row[1] != generate_text("one", 64)}
    rows_per_stage = [
        Counter(collect_sorted_tuples(result, "doc_id", "text", "lang", "source"))
        for result in filtered
    ]
    assert rows_per_stage == [
        Counter(EDGE_CASE_DOCUMENTS),
        Counter(deduplicated),
        Counter(decontaminated),
    ]
    assert ids(sharded) == ids(mixed) == ids(mix_sources(filtered[-1]))
    assert set(collect_sorted_tuples(mixed, "key", "row", "count")) == {
        ("my key", "my row", "my count")
    }


def test_empty_corpus(spark, empty_corpus):
    assert collect(corpus_pipeline.run(spark, empty_corpus)) == []
