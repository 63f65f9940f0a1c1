"""Queries that run each operator with production settings over the full tables of a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    regexp_extract,
    sha2,
    substring_index,
    unhex,
    when,
)

from quayside.llm.corpus import assign_fold, read_table, text_or_empty
from quayside.llm.decontamination import detect_contamination
from quayside.llm.language_id import identify_languages, fit_prototypes
from quayside.llm.mixing import mix_sources
from quayside.llm.near_duplicates import find_near_duplicates
from quayside.llm.quality import ACCEPTANCE_THRESHOLD, fit_quality_model, quality_score
from quayside.llm.sentence_spans import remove_repeated_spans
from quayside.llm.sharding import assign_shards
from quayside.llm.token_counts import count_tokens
from quayside.llm.warc_reader import read_archives
from quayside.llm.warc_writer import extract_page_id, payload_digest, write_archives
from quayside.scratch import new_scratch_path

VOCABULARY_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
NUM_SHARDS = 16
NEAR_DUPLICATE_THRESHOLD = 0.85


def token_counts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(read_table(spark, corpus, "documents"), VOCABULARY_FILE)
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def document_shards(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's shard and slot; see ``build_shard_manifest``."""
    return build_shard_manifest(read_table(spark, corpus, "documents"))


def build_shard_manifest(docs: DataFrame) -> DataFrame:
    """Assign each row to a slot in one of 16 shards of near-equal byte size, co-locating identical texts.

    A document's size is its UTF-8 length plus one separator byte; a null text counts as empty. The sharding policy
    (``law``) is ``bytes``, which does not define placement after adding a 17th shard, so ``grown_shard`` is null.
    """
    content = text_or_empty().cast("binary")
    doc_metadata = docs.select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("bytes").alias("law"),
        unhex(sha2(content, 256)).alias("digest"),
    )
    assigned = assign_shards(
        doc_metadata, col("digest"), col("size"), shards=NUM_SHARDS
    )
    return assigned.drop("digest").withColumn("grown_shard", lit(None).cast("int"))


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, corpus, "documents")
    held_out = assign_fold(4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_prototypes(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def span_deduplicated_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's text with duplicate spans removed, along with the removed ranges."""
    return remove_repeated_spans(read_table(spark, corpus, "documents"))


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's quality score and predicted label, holding out a third of the labels from training."""
    docs = read_table(spark, corpus, "documents")
    held_out = assign_fold(3).eqNullSafe(1)
    model = fit_quality_model(
        docs, read_table(spark, corpus, "labels").where(~held_out)
    )
    score = quality_score(spark, model, col("text"))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
    )


def training_stream(spark: SparkSession, corpus: str) -> DataFrame:
    """Return a temperature-sampled mix of the sources that is the same size as the corpus."""
    return mix_sources(read_table(spark, corpus, "documents")).drop("text_hash")


def near_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's near-duplicate group, marking the smallest id in each group as kept."""
    grouped = find_near_duplicates(
        read_table(spark, corpus, "documents"), NEAR_DUPLICATE_THRESHOLD
    )
    return grouped.withColumn(
        "kept", col("doc_id").eqNullSafe(col("component_id"))
    ).drop("text_hash")


def archived_pages(spark: SparkSession, corpus: str) -> DataFrame:
    """Write all pages as WARC files to the shared scratch directory, read them back and return each record's metadata.

    Size and digest are computed from the payload for response records, and taken from the headers for revisit records.
    """
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, corpus, "pages"), archive_dir)
    headers = col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    declared_bytes = regexp_extract("http_head", r"Content-Length: (\d+)", 1).try_cast(
        "long"
    )
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return read_archives(spark, archive_dir).select(
        extract_page_id(headers["warc-record-id"]).alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(payload_digest(col("payload")))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        extract_page_id(headers["warc-refers-to"]).alias("refers_to"),
    )


def benchmark_contamination(spark: SparkSession, corpus: str) -> DataFrame:
    """Return whether each document contains benchmark items, and which ones."""
    return detect_contamination(
        read_table(spark, corpus, "documents"), read_table(spark, corpus, "benchmark")
    ).drop("text_hash")
