"""Write web pages as WARC 1.1 archives (ISO 28500) with payload deduplication."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    octet_length,
    regexp_extract,
    replace,
    sha1,
    sha2,
    substring,
    translate,
    unhex,
    when,
)

from quayside.llm.arrays import let
from quayside.llm.corpus import text_or_empty
from quayside.operators.costly import compute_once
from quayside.operators.lookup import join_lookup

_CRLF = "\r\n"
_PAGE_URN_PREFIX = "urn:quayside:page:"
_UNKNOWN_URI = "about:blank"
# Percent-encodings for characters that would terminate a header line or be trimmed from it.
_URI_ESCAPES = {"\t": "%09", "\n": "%0A", "\r": "%0D", " ": "%20"}
# Base32 alphabets used by SQL's conv and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder, one archive per task.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the highest id is written as
    a ``response``; the others become ``revisit`` records that reference it and contain only the HTTP header.
    Archives are uncompressed so that they can be read in byte ranges. They are committed by Spark's text writer, so
    a lost executor leaves no partial file, and file names end in ``.txt``.

    Null html becomes an empty payload, a null URL becomes ``about:blank``, and whitespace in URLs is
    percent-encoded. A page with a null id is always a response and is never referenced. Duplicate rows produce
    duplicate records, other columns are ignored, and empty input produces a folder with no records.
    """
    payloads = pages.select("page_id", "url", text_or_empty("html").alias("payload"))
    # WARC digests use SHA-1, which is vulnerable to collisions, so deduplicate on SHA-256 instead.
    hashed = compute_once(payloads, content=unhex(sha2("payload", 256)))
    duplicates = (
        hashed.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.min("page_id").alias("least"))
        .where(col("least") < col("original"))
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = join_lookup(hashed, duplicates.drop("least"), ["content"], "left").select(
        _build_record(warc_date)
    )
    records.write.text(folder, compression="none", lineSep=2 * _CRLF)


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, converted 40 bits at a time."""

    def hex_to_base32(hex_digest: Column) -> Column:
        parts = (
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        )
        return translate(concat(*parts), _CONV_DIGITS, _BASE32_DIGITS)

    return let(sha1(payload), hex_to_base32)


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by ``write_archives``; return null for any other id."""
    return regexp_extract(record_id, rf"^<{_PAGE_URN_PREFIX}(-?\d+):", 1).try_cast(
        "long"
    )


def _build_record(warc_date: str) -> Column:
    is_revisit = coalesce(col("page_id") < col("original"), lit(False))
    payload_length = octet_length("payload")
    http_head = _build_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": payload_length,
        },
    )
    uri = coalesce("url", lit(_UNKNOWN_URI))
    for character, escape in _URI_ESCAPES.items():
        uri = replace(uri, lit(character), lit(escape))

    def build_warc_header(digest: Column) -> Column:
        fields = {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _build_record_id("page_id", digest),
            "WARC-Date": lit(warc_date),
            "WARC-Target-URI": uri,
            "WARC-Payload-Digest": concat(lit("sha1:"), digest),
            "WARC-Profile": when(
                is_revisit,
                "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            ),
            "WARC-Refers-To": when(is_revisit, _build_record_id("original", digest)),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(http_head)
            + when(is_revisit, 0).otherwise(payload_length),
        }
        return _build_header_block("WARC/1.1", fields)

    body = when(is_revisit, "").otherwise(col("payload"))
    return concat(
        let(payload_digest(col("payload")), build_warc_header), http_head, body
    )


def _build_record_id(id_column: str, digest: Column) -> Column:
    page_id = coalesce(col(id_column).cast("string"), lit("unnumbered"))
    return concat(lit(f"<{_PAGE_URN_PREFIX}"), page_id, lit(":"), digest, lit(">"))


def _build_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block terminated by an empty line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(_CRLF, lit(first_line), *lines, lit(_CRLF))
