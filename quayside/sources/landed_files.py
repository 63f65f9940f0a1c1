"""Read a folder of files as one row per file, with its id, arrival time and body.

Spark's file listing skips empty files and names that start with ``_`` or ``.``. Every landed file must be
loaded or reported, so this module's listing includes them.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, length, timestamp_micros

from quayside import folders
from quayside.operators.running import rows_before, with_window_columns
from quayside.scratch import materialize_with_metrics
from quayside.session import shuffle_partitions
from quayside.sources.file_access import resolve_uri, open_file

_LISTING_SCHEMA = pa.schema({"path": pa.string(), "modified": pa.int64()})


def read_files(
    spark: SparkSession,
    path: str,
    id_column: str = "doc_id",
    *,
    required: bool = False,
    skip: DataFrame | None = None,
    after_id: int = 0,
) -> DataFrame:
    """Read a path, glob or folder as one row per file: id, ``received_at``, ``body``, ``size_bytes`` and ``path``.

    Files are numbered from ``after_id + 1`` by modification time, then path. Files whose ``path`` is in ``skip``
    are not opened. The body holds the file's unmodified bytes; downstream parsers reject invalid UTF-8. A missing
    path returns no rows, or raises an error if ``required`` is set.
    """
    roots = folders.glob_uris(spark, path)
    if required and not roots:
        # Let Spark raise the same missing-path error as for any other input.
        spark.read.load(path, "binaryFile")
    listing = spark.createDataFrame(
        pa.Table.from_pylist(
            [file for root in roots for file in _list_files(root)], _LISTING_SCHEMA
        )
    )
    if skip is not None:
        listing = listing.join(skip.select("path"), "path", "left_anti")
    listing, metrics = materialize_with_metrics(listing, files=count("*"))
    numbered_df = with_window_columns(
        listing, [], ["modified", "path"], metrics["files"], _before=rows_before()
    )

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, uri in enumerate(batch["path"].to_pylist()):
                with open_file(uri) as file:
                    yield batch.slice(i, 1).append_column(
                        "content", pa.array([file.read()], pa.binary())
                    )

    num_partitions = max(min(metrics["files"], shuffle_partitions(spark)), 1)
    files = numbered_df.repartition(num_partitions, "path").mapInArrow(
        read_contents, f"{numbered_df.schema.toDDL()}, content binary"
    )
    return files.select(
        (col("_before") + (after_id + 1)).alias(id_column),
        timestamp_micros("modified").cast("timestamp_ntz").alias("received_at"),
        col("content").cast("string").alias("body"),
        length("content").cast("long").alias("size_bytes"),
        "path",
    )


def _list_files(root: str) -> list[dict]:
    """Recursively list the files at a URI, excluding the checksum files Hadoop writes next to local files."""
    filesystem, root_path = resolve_uri(root)
    root_info = filesystem.get_file_info(root_path)
    file_infos = (
        [root_info]
        if root_info.is_file
        else filesystem.get_file_info(FileSelector(root_path, recursive=True))
    )
    return [
        {
            "path": root + quote(file.path.removeprefix(root_path), safe="/:@"),
            "modified": file.mtime_ns // 1000,
        }
        for file in file_infos
        if file.is_file
        and not (file.base_name.startswith(".") and file.extension == "crc")
    ]
