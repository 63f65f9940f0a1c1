"""Cleaned CSV and JSON report writers. Each output is a directory of part files, complete once ``_SUCCESS`` exists."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside import folders
from quayside.schemas import READING_HEADER

_SPARK_OUTPUT_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    "_NOTE-",
    "._NOTE-",
)


def write_csv(
    df: DataFrame,
    output_dir: str,
    header: Mapping[str, str] = READING_HEADER,
    partition_by: Sequence[str] = (),
) -> None:
    """Write a CSV with the given header names, preserving row order and overwriting any previous output.

    Values round-trip unchanged: whitespace is preserved, quotes are doubled, null is an empty field and an empty
    string is ``""``. Dates are written as ``yyyy-MM-dd``. ``partition_by`` creates one ``key=value`` directory per
    value. Duplicate header names (case-insensitive) get a ``.1`` suffix.
    """
    _check_safe_to_overwrite(df.sparkSession, output_dir)
    renamed_df = df.select(*header, *partition_by).toDF(
        *_make_names_unique(header.values()), *partition_by
    )
    renamed_df.write.partitionBy(*partition_by).csv(
        output_dir,
        mode="overwrite",
        header=True,
        encoding="UTF-8",
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_json_document(document_df: DataFrame, output_dir: str) -> None:
    """Write a single-row DataFrame as one UTF-8 JSON document, keeping null fields and overwriting previous output."""
    _check_safe_to_overwrite(document_df.sparkSession, output_dir)
    document_df.write.json(
        output_dir, mode="overwrite", encoding="UTF-8", ignoreNullFields=False
    )


def add_output_marker(spark: SparkSession, output_dir: str, marker: str) -> None:
    """Add a metadata marker file to a completed output. Readers ignore markers, and the next write clears them."""
    folders.create_marker(spark, f"{output_dir}/_NOTE-{marker}")


def read_output_markers(spark: SparkSession, output_dir: str) -> set[str]:
    """Return the names of the metadata markers in an output directory."""
    return {
        name.removeprefix("_NOTE-")
        for name in folders.list_names(spark, output_dir)
        if name.startswith("_NOTE-")
    }


def _make_names_unique(names: Iterable[str]) -> list[str]:
    unique_names = {}
    for name in names:
        while name.lower() in unique_names:
            name += ".1"
        unique_names[name.lower()] = name
    return list(unique_names.values())


def _check_safe_to_overwrite(spark: SparkSession, output_dir: str) -> None:
    """Reject a directory containing unrelated files, since overwrite mode would delete them if the path is mistyped."""
    unexpected_names = [
        name
        for name in folders.list_names(spark, output_dir)
        if not name.startswith(_SPARK_OUTPUT_PREFIXES)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{output_dir} holds {unexpected_names[0]!r}, which is no earlier output; choose another folder."
        )
