"""Strict, parallel, order-preserving reader that loads a large CSV file or folder as string columns.

Spark's CSV source silently repairs invalid quoting, and assigns a whole file to one task if values may contain
line breaks. This reader splits files into byte ranges. A fast quote scan rejects invalid quoting before any
record is read, and determines whether each range starts inside a quoted value. Partitions preserve the input
order, and ``line_id`` is a record's byte offset in the whole input.
"""

from __future__ import annotations

import itertools
import logging
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, format_string, lit, when

from quayside.operators.constraints import LoadRejected
from quayside.schemas import READING_HEADER, to_ddl
from quayside.sources.csv_ranges import detect_codec, count_quotes, read_records

log = logging.getLogger(__name__)

# Null markers commonly written by spreadsheets and DataFrame libraries.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "<NA>",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_MIN_TASK_BYTES = 1024 * 1024
_WHOLE_FILE_BYTES = 2**62


@dataclass(frozen=True)
class CsvDialect:
    """CSV format settings: the header name of each column and the tokens to read as null."""

    header: Mapping[str, str] = field(default_factory=READING_HEADER.copy)
    null_tokens: Sequence[str] = ()


READINGS_CSV = CsvDialect()


class _ByteRange(NamedTuple):
    """A file's byte range from ``start`` to ``end``. ``base`` is the file's offset in the whole input."""

    task: int
    uri: str
    start: int
    end: int
    base: int = 0
    inside: bool = False
    broken: bool = False
    header_at: int = -1


class _InputMetadata(NamedTuple):
    ranges: list[_ByteRange]
    headers: dict[tuple[str, ...], str]
    faults: list[str]


def read_by_name(
    spark: SparkSession, path: str, dialect: CsvDialect = READINGS_CSV
) -> DataFrame:
    """Read the dialect's columns by header name, in any order, plus ``line_id`` for ordering the records.

    Other columns are dropped, empty lines are skipped and short records are padded with nulls. A missing path is
    an error. Invalid quoting, a missing column or mismatched headers raise ``LoadRejected`` eagerly.
    A record with too many fields or invalid UTF-8 fails the job that reads it.
    """
    return _read_named_columns(spark, path, dialect, with_others=False)[0]


def read_all_columns(
    spark: SparkSession, path: str, dialect: CsvDialect = READINGS_CSV
) -> tuple[DataFrame, dict[str, str]]:
    """Like ``read_by_name``, but append the extra columns and also return each column's header name."""
    return _read_named_columns(spark, path, dialect, with_others=True)


def read_by_position(
    spark: SparkSession,
    path: str,
    dialect: CsvDialect = READINGS_CSV,
    folder_key: str | None = None,
) -> DataFrame:
    """Read the dialect's columns by position and add a ``malformed`` flag.

    The flag is set for records with the wrong field count, empty lines, records in a block with invalid UTF-8,
    and the single placeholder row emitted for a file with invalid quoting. Headers are skipped without validation.
    With ``folder_key``, the number in a file's ``key=N`` partition folder becomes a column. A missing path is an
    error.
    """
    metadata = _inspect_input(spark, path)
    for error in metadata.faults:
        log.warning("%s", error)
    records = _read_ranges(
        spark, metadata.ranges, dict(zip(dialect.header, itertools.count())), folder_key
    )
    malformed = (col("_unreadable") | (col("_width") != len(dialect.header))).alias(
        "malformed"
    )
    partition_cols = [col("_folder").alias(folder_key)] if folder_key else []
    return records.select(
        *_nullify_tokens(dialect.header, dialect), malformed, *partition_cols
    )


def null_if_token(text: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Return null if the text exactly matches one of the tokens, otherwise the text."""
    return when(~text.isin(list(tokens)), text) if tokens else text


def _read_named_columns(
    spark: SparkSession, path: str, dialect: CsvDialect, *, with_others: bool
) -> tuple[DataFrame, dict[str, str]]:
    metadata = _inspect_input(spark, path)
    if metadata.faults:
        raise LoadRejected(
            f"{len(metadata.faults)} CSV file(s) cannot be read. {metadata.faults[0]}"
        )
    if len(metadata.headers) > 1:
        raise LoadRejected(
            "In {1} the CSV header does not conform to that of {0}".format(
                *metadata.headers.values()
            )
        )
    header = next(iter(metadata.headers), ())
    if missing := [name for name in dialect.header.values() if name not in header]:
        raise LoadRejected(f"The CSV header at {path} lacks: {', '.join(missing)}")
    indices = {column: header.index(name) for column, name in dialect.header.items()}
    if with_others:
        indices |= {
            f"other_{index}": index
            for index in range(len(header))
            if index not in indices.values()
        }
    error_message = format_string(
        "The record near byte %d of %s is too long or no UTF-8", "line_id", lit(path)
    )
    is_readable = assert_true(
        ~col("_unreadable") & (col("_width") <= len(header)), error_message
    ).isNull()
    validated_df = _read_ranges(spark, metadata.ranges, indices).where(
        is_readable & (col("_width") > 0)
    )
    records = validated_df.select("line_id", *_nullify_tokens(indices, dialect))
    return records, {column: header[index] for column, index in indices.items()}


def _nullify_tokens(columns: Iterable[str], dialect: CsvDialect) -> list[Column]:
    return [
        null_if_token(col(name), dialect.null_tokens).alias(name) for name in columns
    ]


def _split_into_ranges(spark: SparkSession, path: str) -> list[_ByteRange]:
    """Split the files into per-task byte ranges, in natural sort order so that part-100000 follows part-99999."""

    def natural_sort_key(file: tuple[str, int]) -> list:
        return [
            (len(part), part) if i % 2 else part
            for i, part in enumerate(re.split(r"(\d+)", file[0]))
        ]

    listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        "_metadata.file_path", "length"
    )
    files = sorted(listing.collect(), key=natural_sort_key)
    bytes_per_core = -(
        -sum(length for _, length in files) // spark.sparkContext.defaultParallelism
    )
    split_size = min(
        max(bytes_per_core, _MIN_TASK_BYTES),
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
    )
    ranges, file_offset = [], 0
    for uri, length in files:
        boundaries = (
            [0, _WHOLE_FILE_BYTES]
            if detect_codec(uri)
            else [0, *range(split_size, length, split_size), length]
        )
        ranges += [
            _ByteRange((file_offset + start) // split_size, uri, start, end)
            for start, end in itertools.pairwise(boundaries)
        ]
        file_offset += length
    return ranges


def _inspect_input(spark: SparkSession, path: str) -> _InputMetadata:
    """Scan quotes and headers. Like Spark's own scan planning, this holds one small row per range on the driver."""
    scan_schema = pa.schema(
        {
            "end": pa.int64(),
            "quotes": pa.int64(),
            "misplaced": pa.list_(pa.int64()),
            "header": pa.list_(pa.string()),
            "header_at": pa.int64(),
        }
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                count_quotes(row["uri"], row["start"], row["end"])._asdict()
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, scan_schema)

    ranges = _split_into_ranges(spark, path)
    scans_df = _parallelize_ranges(spark, ranges).mapInArrow(
        scan_partition,
        "end long, quotes long, misplaced array<long>, header array<string>, header_at long",
    )
    metadata, base = _InputMetadata([], {}, []), 0
    for uri, group in itertools.groupby(
        zip(ranges, scans_df.collect(), strict=True), lambda pair: pair[0].uri
    ):
        file_ranges, scans = zip(*group)
        quote_states = [
            total % 2 == 1
            for total in itertools.accumulate(
                (scan.quotes for scan in scans), initial=0
            )
        ]
        misplaced = [
            scan.misplaced[in_quotes]
            for scan, in_quotes in zip(scans, quote_states)
            if scan.misplaced[in_quotes] is not None
        ]
        if misplaced or quote_states[-1]:
            reason = (
                f"the quote at byte {misplaced[0]} is out of place"
                if misplaced
                else "a quote is never closed"
            )
            metadata.faults.append(f"Broken quoting in {uri}: {reason}")
            metadata.ranges.append(file_ranges[0]._replace(base=base, broken=True))
        elif scans[0].header is not None:
            metadata.headers.setdefault(tuple(scans[0].header), uri)
            with_offsets = (
                byte_range._replace(base=base, header_at=scans[0].header_at)
                for byte_range in file_ranges
            )
            metadata.ranges.extend(
                byte_range._replace(inside=in_quotes)
                for byte_range, in_quotes in zip(with_offsets, quote_states)
            )
        base += scans[-1].end
    return metadata


def _read_ranges(
    spark: SparkSession,
    ranges: list[_ByteRange],
    indices: Mapping[str, int],
    folder_key: str | None = None,
) -> DataFrame:
    """Read the fields at the given indices, plus each record's field count as ``_width`` (0 for an empty line)."""
    partition_pattern = re.compile(rf".*/{folder_key}=(-?\d+)/")

    def build_batch(
        byte_range: dict, offsets: np.ndarray, widths: np.ndarray, arrays: list | None
    ) -> pa.RecordBatch:
        num_rows = len(offsets)
        partition_match = partition_pattern.match(byte_range["uri"])
        return pa.record_batch(
            {
                "line_id": byte_range["base"] + offsets,
                "_width": widths,
                "_unreadable": pa.repeat(arrays is None, num_rows),
                "_folder": pa.repeat(
                    pa.scalar(partition_match and int(partition_match[1]), pa.int64()),
                    num_rows,
                ),
                **dict(
                    zip(
                        indices,
                        arrays or itertools.repeat(pa.nulls(num_rows, pa.string())),
                    )
                ),
            }
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for byte_range in (row for batch in batches for row in batch.to_pylist()):
            if byte_range["broken"]:
                yield build_batch(
                    byte_range, np.zeros(1, np.int64), np.ones(1, np.int64), None
                )
                continue
            for block in read_records(
                byte_range["uri"],
                byte_range["start"],
                byte_range["end"],
                byte_range["inside"],
            ):
                records = block.where(block.offsets != byte_range["header_at"])
                try:
                    arrays = [
                        records.column(index).cast(pa.string())
                        for index in indices.values()
                    ]
                except pa.ArrowInvalid:
                    arrays = None
                yield build_batch(
                    byte_range,
                    records.offsets,
                    records.widths * records.not_blank(),
                    arrays,
                )

    metadata_cols = {
        "line_id": "long",
        "_width": "long",
        "_unreadable": "boolean",
        "_folder": "long",
    }
    return _parallelize_ranges(spark, ranges).mapInArrow(
        read_partition, to_ddl(metadata_cols | dict.fromkeys(indices, "string"))
    )


def _parallelize_ranges(spark: SparkSession, ranges: list[_ByteRange]) -> DataFrame:
    """Create a DataFrame of the ranges, preserving their order within and across partitions."""
    types = {"uri": pa.string(), "inside": pa.bool_(), "broken": pa.bool_()}
    schema = pa.schema(
        (name, types.get(name, pa.int64())) for name in ("number", *_ByteRange._fields)
    )
    table = pa.Table.from_pylist(
        [{"number": i, **byte_range._asdict()} for i, byte_range in enumerate(ranges)],
        schema,
    )
    num_partitions = ranges[-1].task + 1 if ranges else 1
    return (
        spark.createDataFrame(table)
        .repartitionById(num_partitions, col("task").cast("int"))
        .sortWithinPartitions("number")
    )
