"""Tests that WARC archives round-trip exactly for any byte range size, even when payloads look like records."""

import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from quayside.llm.queries import archived_pages
from quayside.llm.warc_reader import CorruptArchiveError, read_archives
from quayside.llm.warc_writer import extract_page_id, write_archives
from tests.llm.support import frame, generate_text, with_clashing_columns, write_corpus
from tests.support import collect, read_table_rows, collect_sorted_tuples


def header(length: int) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nX-Note: folded\r\n\tline\r\ncontent-length:  %d\r\n\r\n"
        % length
    )


def record(block: bytes) -> bytes:
    return header(len(block)) + block + b"\r\n\r\n"


# Synthetic payloads that look like records: a nested archive, a header whose content length leads to the next real
# record, a header whose content length runs past the end of the file, and bare WARC magic bytes.
DECOY_PAYLOADS = [
    record(b"inner") * 30,
    header(4) + b"tail",
    header(10**9),
    b"WARC/1.1\r\n" * 50,
    b"x: WARC/1.0\r\ny: z",
]


def summarize_pages(pages: list[tuple]) -> Counter:
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            (
                other_id
                for other_id, _, other_html in pages
                if other_id is not None and (other_html or "") == (html or "")
            ),
            default=None,
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if page_id is not None and page_id < canonical_id
            else ("response", None)
        )
        rows.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return Counter(rows)


@pytest.mark.parametrize("range_bytes", [37, 500, 10**6])
def test_reads_only_top_level_records(spark, tmp_path, range_bytes):
    blocks = [
        b"",
        *DECOY_PAYLOADS,
        bytes(range(256)) * 8,
        *DECOY_PAYLOADS[::-1],
        b"\r\n\r\n",
    ]
    archive_dir = tmp_path / "with space"
    archive_dir.mkdir()
    (archive_dir / "a.warc").write_bytes(b"".join(map(record, blocks)))
    (archive_dir / "b.warc").write_bytes(record(DECOY_PAYLOADS[0]))
    (archive_dir / "empty.warc").touch()
    rows = collect(
        read_archives(spark, str(archive_dir), range_bytes).orderBy("path", "offset")
    )
    assert [row["payload"] for row in rows] == [*blocks, DECOY_PAYLOADS[0]]
    assert [row["offset"] for row in rows[:3]] == [
        0,
        len(record(b"")),
        len(record(b"") + record(DECOY_PAYLOADS[0])),
    ]
    assert (
        dict(rows[0]["headers"])["x-note"] == "folded line"
        and rows[0]["http_head"] is None
    )


def test_nested_gzip_members_are_not_parsed_as_records(spark, tmp_path):
    blocks = [
        b"first",
        gzip.compress(record(b"inner")) * 40,
        generate_text("long", 30_000).encode(),
        b"",
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(gzip.compress(record(block), compresslevel=0) for block in blocks)
    )
    assert [
        payload
        for _, payload in collect_sorted_tuples(
            read_archives(spark, str(tmp_path), 2000), "offset", "payload"
        )
    ] == blocks


# Deliberately corrupt inputs: a truncated archive, a stray byte between two records, and a non-WARC file.
@pytest.mark.parametrize(
    "content",
    [(record(b"a") * 9)[:-3], record(b"a") + b"?" + record(b"b") * 9, b"plain text"],
)
def test_raises_on_corrupt_archive(spark, tmp_path, content):
    (tmp_path / "good.warc").write_bytes(record(b"fine"))
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(CorruptArchiveError, match="bad.warc"):
        read_archives(spark, str(tmp_path), 500)


def test_small_payloads_are_not_written_as_revisit_records(
    spark, tmp_path, either_path
):
    pages = [
        (1, "http://a.example/x y\r\n", "tiny"),
        (2, None, "tiny"),
        (3, "u", "larger é"),
        (4, "u", "larger é"),
    ]
    write_archives(
        with_clashing_columns(frame(spark, pages, "pages")),
        str(tmp_path / "out"),
        min_revisit_bytes=5,
    )
    header_cols = (
        col("headers")[f"warc-{name}"] for name in ("record-id", "type", "target-uri")
    )
    records_df = read_archives(spark, str(tmp_path / "out")).select(
        extract_page_id(next(header_cols)), *header_cols, "payload"
    )
    assert collect_sorted_tuples(
        records_df.toDF("page_id", "kind", "uri", "payload")
    ) == [
        (1, "response", "http://a.example/x%20y%0D%0A", b"tiny"),
        (2, "response", "about:blank", b"tiny"),
        (3, "revisit", "u", b""),
        (4, "response", "u", "larger é".encode()),
    ]


def test_edge_case_rows(spark, tmp_path):
    payloads = [
        None,
        "",
        "",
        "é😀\x00\r",
        "é😀\x00\r",
        generate_text("long", 50_000),
        *map(bytes.decode, DECOY_PAYLOADS),
    ]
    pages = [
        (n - 2, f"http://a.example/{'p' * 100_000 * (n == 3)}WARC/1.1", html)
        for n, html in enumerate(payloads)
    ]
    pages += [pages[0], pages[4], (None, None, ""), (None, "", "alone")]
    assert Counter(
        collect_sorted_tuples(
            archived_pages(spark, write_corpus(tmp_path, pages=pages))
        )
    ) == summarize_pages(pages)


def test_full_corpus(spark, corpus):
    pages = [tuple(row.values()) for row in read_table_rows(corpus, "pages")]
    assert Counter(
        collect_sorted_tuples(archived_pages(spark, corpus))
    ) == summarize_pages(pages)


def test_empty_corpus(spark, empty_corpus):
    assert collect(archived_pages(spark, empty_corpus)) == []
