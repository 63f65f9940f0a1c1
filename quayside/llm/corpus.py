"""Corpus table schemas and document key helpers.

Operators read ``doc_id`` and ``text`` (and ``source`` or ``lang`` where documented) and ignore all other
columns, whatever their names. A document is keyed by its id together with a hash of its text, so
results can be joined back even when ids are null or duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from quayside.scratch import measure
from quayside.session import get_broadcast_threshold

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus directory. The explicit schema avoids opening files for schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{corpus_dir}/{name}.parquet"
    )


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def assign_fold(num_folds: int) -> Column:
    """Return the document's zero-based fold, using a CRC32 of its id so that other tools can reproduce it."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def doc_key(docs: DataFrame) -> Column:
    """Return the document key: a struct of ``doc_id`` and ``text_hash`` that is itself never null."""
    return struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        xxhash64(docs["text"]).alias("text_hash"),
    )


def semi_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` and ``text_hash`` appear in ``doc_keys``."""
    return _join_on_doc_key(docs, doc_keys, "left_semi")


def anti_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` and ``text_hash`` do not appear in ``doc_keys``."""
    return _join_on_doc_key(docs, doc_keys, "left_anti")


def _join_on_doc_key(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Join on the document key. Texts are shuffled only if the keys' measured size exceeds the broadcast threshold."""
    measured = measure(doc_keys.select(struct("doc_id", "text_hash").alias("key")))
    keys = measured.frame.hint(
        "broadcast"
        if measured.size_bytes <= get_broadcast_threshold(docs.sparkSession)
        else "merge"
    )
    return docs.join(keys, doc_key(docs) == keys["key"], how)
