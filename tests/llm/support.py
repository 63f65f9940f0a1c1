"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quayside.llm.corpus import TABLE_SCHEMAS
from tests.support import write_parquet

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_COLUMNS = (
    "doc",
    "key",
    "row",
    "node",
    "size",
    "group",
    "score",
    "count",
    "weight",
    "block",
    "draw",
    "origin",
    "found",
    "text_hash",
    "n_tokens",
    "n_rows",
    "kept",
    "content",
    "payload",
    "_salt",
    "odd.name",
    "odd name",
)


def generate_text(seed: int | str, num_words: int) -> str:
    """Generate random words with a period after every eighth. Different seeds share no word sequences."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(4, 8)))
        for _ in range(num_words)
    )
    return " ".join(
        f"{word}." if index % 8 == 7 else word for index, word in enumerate(words)
    )


# Covers nulls in every column, empty and very long texts, duplicate texts, a duplicate row and a duplicate ID.
EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\n", "en", None),
    (4, "word", "en", "b"),
    (5, "12 + 34 = 46 😀", "de", "b"),
    (6, generate_text("long", 30_000), "en", "a"),
    (7, generate_text("twin", 64), "de", "b"),
    (8, generate_text("twin", 64), "de", None),
    (9, generate_text("again", 64), "en", "a"),
    (9, generate_text("again", 64), "en", "a"),
    (10, generate_text("one", 64), "en", "b"),
    (10, generate_text("other", 64), "en", "b"),
    (None, generate_text("nameless", 64), "en", "a"),
    (None, None, None, None),
    (-(2**63), "x" * 40_000, "de", "a"),
]


def frame(
    spark: SparkSession, rows: Iterable[tuple], table: str = "documents"
) -> DataFrame:
    """Create a DataFrame with a corpus table's schema, filling omitted columns with null."""
    columns = _get_table_columns(table)
    schema = pa.schema(
        (name, pa.string() if dtype == "string" else pa.int64())
        for name, dtype in columns.items()
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    )


def create_numbered_df(
    spark: SparkSession, texts: Iterable[str | None], table: str = "documents"
) -> DataFrame:
    return frame(spark, enumerate(texts), table)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"my {name}") for name in CLASHING_COLUMNS})


def write_corpus(directory: Path, **tables: Iterable[tuple]) -> str:
    """Write a corpus as Parquet and return its directory. Unspecified tables are written empty."""
    for name in TABLE_SCHEMAS:
        columns = _get_table_columns(name)
        write_parquet(
            directory / f"{name}.parquet",
            columns,
            (dict(zip(columns, row)) for row in tables.get(name, [])),
        )
    return str(directory)


def _get_table_columns(table: str) -> dict[str, str]:
    return dict(column.split() for column in TABLE_SCHEMAS[table].split(", "))
