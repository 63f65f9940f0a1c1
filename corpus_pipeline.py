"""Build training shards from raw documents: filter by quality, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder that also holds the labels and
the benchmark. Every stage but the last preserves its input columns, including extra ones. Null handling follows
the stage's underlying operator, and empty input produces empty output.

Usage: spark-submit corpus_pipeline.py CORPUS_FOLDER NEW_OUTPUT_FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, struct

from quayside.llm.corpus import (
    doc_key,
    semi_join_documents,
    read_table,
    anti_join_documents,
)
from quayside.llm.decontamination import detect_contamination
from quayside.llm.mixing import mix_sources
from quayside.llm.near_duplicates import find_near_duplicates
from quayside.llm.quality import ACCEPTANCE_THRESHOLD, fit_quality_model, quality_score
from quayside.llm.queries import build_shard_manifest
from quayside.scratch import materialize, new_scratch_path
from quayside.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a quality model fitted on the labelled documents. Without labels, keep all rows."""
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return docs.where(quality_score(spark, model, docs["text"]) >= ACCEPTANCE_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group. Texts without words never count as duplicates."""
    doc_counts = (
        find_near_duplicates(docs).groupBy("doc_id", "text_hash", "kept").count()
    )
    duplicates = materialize(doc_counts.where(~col("kept") | (col("count") > 1)))
    unique_docs = anti_join_documents(docs, duplicates)
    repeated_keys = duplicates.where("kept")
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        _with_doc_key(semi_join_documents(docs, repeated_keys))
        .dropDuplicates(["key"])
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return anti_join_documents(
        docs,
        detect_contamination(docs, read_table(spark, sf_dir, "benchmark")).where(
            "contaminated"
        ),
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents with temperature sampling, downsampling large sources and upsampling small ones."""
    join_keys = {"key": struct("doc_id", "text_hash"), "origin": struct("source")}
    sample_counts = mix_sources(docs).withColumns(join_keys).groupBy(*join_keys).count()
    keyed_docs = _with_doc_key(docs).withColumn("origin", struct("row.source"))
    sampled_docs = keyed_docs.join(sample_counts, list(join_keys)).dropDuplicates(
        list(join_keys)
    )
    return sampled_docs.withColumn("draw", explode(sequence(lit(1), "count"))).select(
        "row.*"
    )


def pack_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a shard and a slot to every row, including repeated rows."""
    return build_shard_manifest(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", pack_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each stage's output as Parquet to the cluster's shared scratch folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def _with_doc_key(docs: DataFrame) -> DataFrame:
    """Return each document's ``key`` and a ``row`` struct, so input columns cannot collide with helper columns."""
    return docs.select(doc_key(docs).alias("key"), struct("*").alias("row"))


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
