"""Document fingerprints using one-permutation MinHash, implemented as SQL expressions that need no shuffle.

Each word shingle is hashed once. The hash's leading bits select a bin, and each bin keeps its minimum (Li, Owen
and Zhang, 2012). An empty bin probes other bins, in an order derived by hashing its index and the attempt number,
and copies the first non-empty one (optimal densification; Shrivastava, 2017). Only the lowest bits of each minimum
are stored, so different minima can collide; ``likeness`` corrects for that bias (Li and König, 2010).
"""

from __future__ import annotations

import hashlib
import itertools
import json
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    bit_count,
    coalesce,
    from_json,
    get,
    lit,
    lower,
    lpad,
    map_from_arrays,
    map_keys,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    transform,
    try_element_at,
    when,
    zip_with,
)

from quayside.llm.arrays import let, ngram_hashes

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DIRECT_PROBES = 4


@dataclass(frozen=True)
class OnePermutationHash:
    """Computes fingerprints of ``bins * bits`` bits. Only fingerprints with the same settings are comparable."""

    bins: int = 128
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "Bins and bits (at most 32) must be powers of two that fill at least 64 bits."
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the packed fingerprint of the whole text as an array of 64-bit words.

        Case and whitespace differences are ignored. A text shorter than a shingle is treated as one shingle.
        Null, empty and blank texts share one fingerprint. The result depends only on the text, not on ids,
        duplicate rows or other columns.
        """
        words = regexp_extract_all(
            lower(coalesce(text, lit(""))), lit(_WORD_PATTERN), 0
        )
        minima = let(
            sort_array(ngram_hashes(words, self.shingle_words)), self._first_of_each_bin
        )
        return let(let(minima, self._densify), self._pack)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts, from 0 to 1, given their fingerprints."""
        lowest_bits = sum(1 << shift for shift in range(0, 64, self.bits))
        mask = lit(int.from_bytes(lowest_bits.to_bytes(8), signed=True)).cast("long")

        def count_mismatched_bins(left_word: Column, right_word: Column) -> Column:
            shifts = (
                shiftrightunsigned(left_word.bitwiseXOR(right_word), shift)
                for shift in range(self.bits)
            )
            return bit_count(reduce(Column.bitwiseOR, shifts).bitwiseAND(mask))

        mismatches = aggregate(
            zip_with(left, right, count_mismatched_bins),
            lit(0),
            lambda total, count: total + count,
        )
        estimate = 1 - mismatches / (self.bins * (1 - 2.0**-self.bits))
        return let(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    @cached_property
    def probe_orders(self) -> list[list[int]]:
        """The probe sequence of each bin: the bin itself, then all other bins in the order they are first probed."""
        orders = []
        for bin_index in range(self.bins):
            visited = {bin_index: None}
            attempts = itertools.count()
            while len(visited) < self.bins:
                digest = hashlib.blake2b(
                    f"{bin_index}/{next(attempts)}".encode(), digest_size=4
                ).digest()
                visited.setdefault(int.from_bytes(digest) % self.bins)
            orders.append(list(visited))
        return orders

    def _bin(self, value: Column) -> Column:
        return (shiftright(value, 65 - self.bins.bit_length()) + self.bins // 2).cast(
            "int"
        )

    def _first_of_each_bin(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda value, i: (i == 0)
            | (self._bin(value) != self._bin(get(sorted_hashes, i - 1))),
        )

    def _densify(self, minima: Column) -> Column:
        orders = from_json(
            lit(json.dumps(self.probe_orders, separators=",:")), "array<array<int>>"
        )

        def probe_first_nonempty(bin_map: Column, order: Column) -> Column:
            # Most lookups succeed within a few probes; the array intersection resolves the rest in one step.
            probes = [
                order[attempt] for attempt in range(min(_DIRECT_PROBES, self.bins))
            ]
            probes.append(array_intersect(order, map_keys(bin_map))[0])
            return coalesce(*(try_element_at(bin_map, probe) for probe in probes))

        minima_by_bin = map_from_arrays(transform(minima, self._bin), minima)
        return let(
            minima_by_bin,
            lambda bin_map: transform(
                orders, lambda order: probe_first_nonempty(bin_map, order)
            ),
        )

    def _pack(self, values: Column) -> Column:
        bins_per_word = 64 // self.bits

        def pack_word(start: Column) -> Column:
            return aggregate(
                sequence(start, start + (bins_per_word - 1)),
                lit(0).cast("long"),
                lambda packed, i: shiftleft(packed, self.bits).bitwiseOR(
                    values[i].bitwiseAND(2**self.bits - 1)
                ),
            )

        return transform(
            sequence(lit(0), lit(self.bins - 1), lit(bins_per_word)), pack_word
        )


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )
