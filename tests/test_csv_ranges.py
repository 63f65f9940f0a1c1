"""Check that reading synthetic CSV files in byte ranges of any size matches a single-pass parse."""

import itertools
from unittest import mock

from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.sources import csv_ranges
from tests import by_hand
from tests.odd_rows import BYTE_ORDER_MARK

CSV_FIELDS = st.sampled_from(
    [
        "",
        "a",
        "é b",
        "\r",
        '""',
        '"x"',
        '"a,b"',
        '"1\n2\r\n3"',
        '"say ""hi"""',
        '"\n\n\n\n\n\n"',
    ]
)
VALID_CSV = st.lists(
    st.tuples(CSV_FIELDS, st.sampled_from([",", ",", "\n", "\r\n"])).map("".join),
    max_size=12,
).map("".join)
CSV_NOISE = st.text('a",\r\n', max_size=3)
CSV_TEXTS = st.tuples(
    st.sampled_from(["", BYTE_ORDER_MARK]), VALID_CSV, CSV_NOISE, VALID_CSV, CSV_FIELDS
).map("".join)


def read_in_ranges(uri: str, file_size: int, range_bytes: int) -> list[list] | None:
    records, in_quotes = [], False
    for start, end in itertools.pairwise(
        [0, *range(range_bytes, file_size, range_bytes), file_size]
    ):
        quote_stats = csv_ranges.count_quotes(uri, start, end)
        if quote_stats.misplaced[in_quotes] is not None:
            return None
        for block in csv_ranges.read_records(uri, start, end, in_quotes):
            records += [
                block.values.slice(offset, width).to_pylist()
                for offset, width in zip(block.firsts, block.widths)
            ]
        in_quotes ^= quote_stats.quotes % 2 == 1
    return (
        None
        if in_quotes
        else [
            [None if value is None else value.decode() for value in fields]
            for fields in records
        ]
    )


@settings(deadline=None, database=None, max_examples=1000)
@given(CSV_TEXTS, st.integers(4, 40), st.integers(4, 40))
def test_any_split_size_matches_reference_parser(
    tmp_path_factory, text, range_bytes, block_bytes
):
    path = tmp_path_factory.getbasetemp() / "ranges.csv"
    file_size = path.write_bytes(text.encode())
    with mock.patch.object(csv_ranges, "_BLOCK_BYTES", block_bytes):
        assert read_in_ranges(
            path.as_uri(), file_size, range_bytes
        ) == by_hand.parse_csv_records(text)
