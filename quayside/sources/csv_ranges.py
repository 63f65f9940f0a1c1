"""Executor-side scanning and parsing of a single byte range of a CSV file.

In correctly quoted CSV, a byte is inside a quoted value if and only if an odd number of quotes precede it. The
first pass therefore only counts the quotes in each range. Given the parity of the preceding quotes, a task can
find record boundaries in the middle of a file, even when quoted values contain line breaks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from quayside.sources.file_access import open_file

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTE, _COMMA, _CR, _LF = b'",\r\n'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()
_CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}
_BLOCK_BYTES = 1024 * 1024


class QuoteScanResult(NamedTuple):
    """A range's actual end offset and quote count, plus the header and its offset for a file's first range.

    ``misplaced`` holds the offset of the first misplaced quote for each possible start state: index 0 if the
    range starts outside a quoted value, index 1 if it starts inside one.
    """

    end: int
    quotes: int
    misplaced: list[int | None]
    header: list[str] | None
    header_at: int | None


class RecordBlock(NamedTuple):
    """A block of complete records, each with its file offset, first index into ``values`` and field count."""

    offsets: np.ndarray
    firsts: np.ndarray
    widths: np.ndarray
    values: pa.Array

    def where(self, mask: np.ndarray) -> RecordBlock:
        """Filter the records by a boolean mask."""
        return RecordBlock(
            self.offsets[mask], self.firsts[mask], self.widths[mask], self.values
        )

    def column(self, index: int) -> pa.Array:
        """Return each record's field at ``index`` as bytes, or null if it is missing or unquoted and empty."""
        return self.values.take(
            pa.array(self.firsts + index, mask=self.widths <= index)
        )

    def not_blank(self) -> np.ndarray:
        """Return a boolean mask of the records that are not empty lines."""
        return (self.widths > 1) | self.column(0).is_valid().to_numpy(
            zero_copy_only=False
        )


def detect_codec(uri: str) -> str | None:
    """Infer the compression codec from the file extension. A compressed file is read as a single range."""
    return _CODECS.get(uri.rpartition(".")[2])


def count_quotes(uri: str, start: int, end: int) -> QuoteScanResult:
    """Count the range's quotes and check that quoted values open after a separator and close before one."""
    quote_count = 0
    misplaced = [None, None]
    header = (None, None)
    blocks = _blocks(uri, max(start - 1, 0))
    offset, window = next(blocks)
    if start == 0:
        header = _parse_header(window, offset)
        window = b"\n" + window
    else:
        offset = start
    # The window includes one byte of lookbehind and two bytes of lookahead around the bytes being scanned.
    for _, block in blocks:
        window += block or b"\r\n"
        scan_length = max(min(len(window) - 3, end - offset), 0)
        data = np.frombuffer(window, np.uint8)
        positions = np.flatnonzero(data[1 : 1 + scan_length] == _QUOTE)
        can_open, can_close = (
            np.isin(data[positions + shift], [_QUOTE, _COMMA, _LF]) for shift in (0, 2)
        )
        can_close |= (data[positions + 2] == _CR) & (data[positions + 3] == _LF)
        for inside in (0, 1):
            invalid_positions = positions[
                ~np.where(
                    (inside + quote_count + np.arange(len(positions))) % 2,
                    can_close,
                    can_open,
                )
            ]
            if misplaced[inside] is None and len(invalid_positions):
                misplaced[inside] = offset + int(invalid_positions[0])
        quote_count = quote_count + len(positions)
        offset = offset + scan_length
        window = window[scan_length:]
        if offset >= end or not block:
            break
    return QuoteScanResult(offset, quote_count, misplaced, *header)


def read_records(uri: str, start: int, end: int, inside: bool) -> Iterator[RecordBlock]:
    """Yield blocks of the records that follow a line ending in the range, plus the file's first if ``start`` is 0."""
    pending = b""
    for offset, block in _blocks(uri, start):
        if not block and not pending:
            return
        data = pending + (block or b"\r\n")
        records, consumed = _split_records(data, offset - len(pending), inside)
        yield records.where(
            ((records.offsets > start) | (start == 0)) & (records.offsets <= end)
        )
        if not block or offset - len(pending) + consumed > end:
            return
        pending = data[consumed:]
        inside = inside and not consumed


def _blocks(uri: str, at: int) -> Iterator[tuple[int, bytes]]:
    """Yield ``(offset, block)`` pairs, skipping any byte-order mark. After EOF, yield empty blocks indefinitely."""
    with open_file(uri) as file:
        file.seek(at)
        stream = (
            pa.CompressedInputStream(file, detect_codec(uri))
            if detect_codec(uri)
            else file
        )
        while True:
            block = stream.read(_BLOCK_BYTES)
            if at == 0 and block.startswith(_BYTE_ORDER_MARK):
                at, block = len(_BYTE_ORDER_MARK), block.removeprefix(_BYTE_ORDER_MARK)
            yield at, block
            at += len(block)


def _parse_header(block: bytes, at: int) -> tuple[list[str] | None, int | None]:
    records, _ = _split_records(block + b"\r\n", at, False)
    records = records.where(records.not_blank())
    if not len(records.offsets):
        return None, None
    names = records.values.slice(records.firsts[0], records.widths[0]).to_pylist()
    return [(name or b"").decode(errors="backslashreplace") for name in names], int(
        records.offsets[0]
    )


def _split_records(text: bytes, at: int, inside: bool) -> tuple[RecordBlock, int]:
    """Return the records that end within the text and the number of bytes consumed."""
    data = np.frombuffer(text, np.uint8)
    separators = np.flatnonzero((data == _COMMA) | (data == _LF))
    separators = separators[
        (np.flatnonzero(data == _QUOTE).searchsorted(separators) + inside) % 2 == 0
    ]
    record_bounds = np.append(0, np.flatnonzero(data[separators] == _LF) + 1)
    separators = separators[: record_bounds[-1]]
    starts = np.append(0, separators + 1)
    consumed, starts = int(starts[-1]), starts[:-1]
    ends = separators - (
        (data[separators] == _LF)
        & (data[separators - 1] == _CR)
        & (separators > starts)
    )
    is_quoted = data[starts] == _QUOTE
    # View the buffer as alternating value and delimiter segments, then take every other segment.
    segment_offsets = np.append(
        np.column_stack(
            [starts + is_quoted, np.maximum(ends - is_quoted, starts + is_quoted)]
        ),
        consumed,
    )
    segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(segment_offsets) - 1,
        [None, pa.py_buffer(segment_offsets), pa.py_buffer(text)],
    )
    values = segments.take(pa.array(2 * np.arange(len(starts)), mask=starts == ends))
    if b'""' in text:
        values = pc.replace_substring(values, '""', '"')
    return (
        RecordBlock(
            at + starts[record_bounds[:-1]],
            record_bounds[:-1],
            np.diff(record_bounds),
            values,
        ),
        consumed,
    )
