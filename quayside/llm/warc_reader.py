"""Read WARC archives in parallel byte ranges by verifying the chain of record boundaries.

A task that starts mid-file cannot distinguish a record from a payload that looks like one, such as a nested
archive. It therefore only emits candidates: each offset that parses as a record header (or as a gzip member in a
``.gz`` file), along with the offset where the next record would start. The valid records are those reachable from
offset 0. Each task follows the links within its own range, and pointer jumping follows them across ranges, in a
number of passes logarithmic in the ranges per file. Only offsets are shuffled; a second scan reads the records.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
)

from quayside.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_to_parquet,
)
from quayside.session import shuffle_partitions
from quayside.sources.file_access import open_file

_HEADER_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n((?:[^\s:]+:[^\r\n]*\r\n(?:[ \t][^\r\n]*\r\n)*+)++)\r\n"
)
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r$", re.IGNORECASE | re.MULTILINE
)
_LINE_FOLDING_PATTERN = re.compile(r"\r\n[ \t]+")
_EMPTY_LINE = b"\r\n\r\n"
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_READ_AHEAD_BYTES = 65_536
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when an archive's records do not form an unbroken chain from offset 0 to the end of the file."""


def read_archives(
    spark: SparkSession, folder: str, range_bytes: int = 8 * 1024 * 1024
) -> DataFrame:
    """Read one row per WARC record: ``path``, ``offset``, ``headers``, ``http_head`` and ``payload``.

    Header names are lowercased. For non-HTTP records, ``http_head`` is null and the payload is the entire content
    block. Records may be larger than a range. ``.gz`` files must be compressed per record, as in the standard. Empty
    files yield no records. A truncated or corrupt file raises ``CorruptArchiveError`` eagerly.
    """
    listing = (
        spark.read.format("binaryFile")
        .load(folder)
        .select(col("_metadata.file_path").alias("path"), "length")
    )
    files, metrics = materialize_with_metrics(
        listing.where(col("length") > 0), longest=F.max("length")
    )
    starts = sequence(lit(0).cast("long"), col("length") - 1, lit(range_bytes))
    ranges = files.withColumn("start", explode(starts))
    ranges = ranges.select(
        "path", "start", least(col("start") + range_bytes, "length").alias("end")
    )

    num_partitions = shuffle_partitions(spark)
    candidates = ranges.repartition(num_partitions, "path", "start").mapInArrow(
        _find_candidate_offsets, "path string, offset long, exit long"
    )
    max_hops = -(-(metrics["longest"] or 1) // range_bytes) - 1
    chain = _filter_reachable_candidates(
        materialize(candidates), passes=max_hops.bit_length()
    )

    end_offsets = chain.select("path", col("exit").alias("length"))
    corrupt_stats = (
        files.join(end_offsets, ["path", "length"], "left_anti")
        .agg(count("*"), F.min("path"))
        .first()
    )
    if corrupt_stats[0]:
        raise CorruptArchiveError(
            f"{corrupt_stats[0]} files are cut off or are no WARC archives, the first being {corrupt_stats[1]}"
        )
    return chain.repartition(num_partitions, "path", "offset").mapInArrow(
        _read_records,
        "path string, offset long, headers map<string, string>, http_head string, payload binary",
    )


def _filter_reachable_candidates(candidates: DataFrame, passes: int) -> DataFrame:
    """Return the first candidate in each range that is reachable from offset 0.

    Each pointer-jumping pass marks the targets of the reached candidates, then doubles the hops each pointer spans.
    """
    join_keys = ["path", "offset"]
    targets = candidates.select(
        "path", explode(array("exit", lit(0))).alias("offset")
    ).distinct()
    entry_points = candidates.join(targets, join_keys, "left_semi")
    state = materialize(
        entry_points.withColumns(
            {"pointer": col("exit"), "reached": col("offset") == 0}
        )
    )
    for _ in range(passes):
        marked = state.where("reached").select(
            "path", col("pointer").alias("offset"), lit(True).alias("marked")
        )
        next_hops = state.select(
            "path", col("offset").alias("pointer"), col("pointer").alias("further")
        )
        joined = state.join(marked, join_keys, "left").join(
            next_hops, ["path", "pointer"], "left"
        )
        pointer = coalesce("further", "pointer")
        reached = coalesce("marked", "reached")
        state = materialize_to_parquet(
            joined.select(
                *join_keys, "exit", pointer.alias("pointer"), reached.alias("reached")
            )
        )
    return state.where("reached").select(*join_keys, "exit")


def _find_candidate_offsets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate with the ``exit`` offset where its chain leaves the range, dropping broken chains."""
    for path, start, end in _rows(batches):
        next_offsets = dict(
            (_find_gzip_candidates if path.endswith(".gz") else _find_plain_candidates)(
                path, start, end
            )
        )
        exits = {}
        for offset, next_offset in reversed(next_offsets.items()):
            if next_offset >= end or next_offset in exits:
                exits[offset] = exits.get(next_offset, next_offset)
        if exits:
            yield pa.record_batch(
                {
                    "path": [path] * len(exits),
                    "offset": list(exits),
                    "exit": list(exits.values()),
                }
            )


def _find_plain_candidates(
    path: str, start: int, end: int
) -> Iterator[tuple[int, int]]:
    data, position = _read_range(path, start, end), 0
    # Resume one byte after the start of each match, since a false positive may overlap a real header.
    while (
        header := _HEADER_PATTERN.search(data, position)
    ) and start + header.start() < end:
        position = header.start() + 1
        if (block_end := _block_end(header)) and _EMPTY_LINE.startswith(
            data[block_end : block_end + 4]
        ):
            yield start + header.start(), start + block_end + len(_EMPTY_LINE)


def _find_gzip_candidates(path: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    with open_file(path) as file:
        data = file.read_at(end - start + _READ_AHEAD_BYTES, start)

        def read_chunk(position: int) -> bytes:
            return data[position : position + _READ_AHEAD_BYTES] or file.read_at(
                _READ_AHEAD_BYTES, start + position
            )

        for magic in _GZIP_MAGIC.finditer(data):
            if start + magic.start() < end and (
                member := _decompress_gzip_member(read_chunk, magic.start())
            ):
                yield start + magic.start(), start + member[1]


def _decompress_gzip_member(
    read_chunk: Callable[[int], bytes], position: int
) -> tuple[bytes, int] | None:
    """Return the content and end offset of the gzip member at ``position``, or None if it is invalid or truncated."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    parts = []
    while not decompressor.eof and (chunk := read_chunk(position)):
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error:
            return None
        position += len(chunk)
    return (
        (b"".join(parts), position - len(decompressor.unused_data))
        if decompressor.eof
        else None
    )


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, start, end in _rows(batches):
        with open_file(path) as file:
            data = file.read_at(end - start, start)
        parsed = (
            _iter_gzip_records(path, data)
            if path.endswith(".gz")
            else _iter_plain_records(path, data)
        )
        if records := [
            (path, start + position, *record) for position, record in parsed
        ]:
            yield pa.record_batch(list(map(list, zip(*records))), schema=_RECORD_SCHEMA)


def _iter_plain_records(path: str, data: bytes) -> Iterator[tuple[int, tuple]]:
    position = 0
    while position < len(data):
        header = _HEADER_PATTERN.match(data, position)
        if not (
            header
            and (block_end := _block_end(header))
            and data.startswith(_EMPTY_LINE, block_end)
        ):
            raise CorruptArchiveError(f"{path} holds something that is no whole record")
        yield position, _parse_record(header[1], data[header.end() : block_end])
        position = block_end + len(_EMPTY_LINE)


def _iter_gzip_records(path: str, data: bytes) -> Iterator[tuple[int, tuple]]:
    position = 0
    while position < len(data):
        content, next_position = _decompress_gzip_member(
            lambda pos: data[pos : pos + _READ_AHEAD_BYTES], position
        )
        yield from (
            (position, record) for _, record in _iter_plain_records(path, content)
        )
        position = next_position


def _parse_record(
    header_lines: bytes, block: bytes
) -> tuple[list[tuple[str, str]], str | None, bytes]:
    fields = {}
    for line in _LINE_FOLDING_PATTERN.sub(
        " ", header_lines.decode(errors="replace")
    ).split("\r\n")[:-1]:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not fields.get("content-type", "").startswith("application/http"):
        return list(fields.items()), None, block
    http_head, _, payload = block.partition(_EMPTY_LINE)
    return list(fields.items()), http_head.decode(errors="replace"), payload


def _block_end(header: re.Match) -> int | None:
    length_match = _CONTENT_LENGTH_PATTERN.search(header[1])
    return header.end() + int(length_match[1]) if length_match else None


def _read_range(path: str, start: int, end: int) -> bytes:
    """Read a byte range and continue past the next empty line, so every header starting in the range is complete."""
    with open_file(path) as file:
        data, read_size = file.read_at(end - start, start), _READ_AHEAD_BYTES
        while (
            data.find(_EMPTY_LINE, end - start) < 0 and start + len(data) < file.size()
        ):
            data, read_size = (
                data + file.read_at(read_size, start + len(data)),
                2 * read_size,
            )
        return data


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())
