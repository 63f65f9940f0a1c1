"""Benchmark contamination detection that tolerates changed numbers, names and units, using only SQL functions.

Items and documents are converted to templates, in which numbers, names and units are typed placeholders (slots).
Template windows are hash-joined, and matches with the same offset between item and document are grouped into an
alignment. Slot values are checked only afterwards: in a re-parameterised question, a value that the item uses
twice must have the same replacement both times, and distinct names must remain distinct.

A slot-only window would match every list of numbers, so it is joined on its literal words. Each alignment is then
also extended with the item's lists (runs of slots), wherever the document has the same slot types at those positions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quayside.llm.arrays import let, ngram_hashes
from quayside.llm.corpus import doc_key, text_or_empty
from quayside.operators.costly import compute_once
from quayside.operators.lookup import join_lookup
from quayside.scratch import materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()
# Units of length, mass, volume, time and money that take a plural s.
PLURALIZABLE_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ton tonne ounce pound
    milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year
    cent dollar euro rupee degree
""".split()
# Other units, abbreviations and symbols.
OTHER_UNITS = """
    inch inches foot feet mm cm m km ft yd mi mph kph mg g kg oz lb lbs ml l sec min hr hrs
    yen yuan usd eur gbp percent celsius fahrenheit kelvin $ € £ ¥ ₹ % °
""".split()
# Lowercase particles inside personal names.
NAME_PARTICLES = "al bin da de del della den der di du ibn la le van von".split()

_UNITS = [
    *PLURALIZABLE_UNITS,
    *(f"{unit}s" for unit in PLURALIZABLE_UNITS),
    *OTHER_UNITS,
]
# A lookahead on the first three letters rejects most words without trying every number word.
_NUMBER_PREFIX_PATTERN = "".join(
    f"[{''.join(sorted({word[pos] for word in NUMBER_WORDS}))}]" for pos in range(3)
)
_NUMBER_WORD_PATTERN = rf"(?i:(?={_NUMBER_PREFIX_PATTERN})(?:{'|'.join(NUMBER_WORDS)}))(?![\p{{L}}\p{{M}}])"
# A number is a single token in any format: 1,200.5, twenty-five, 3 million.
_NUMBER_PATTERN = rf"(?:[0-9]+(?:[.,:/][0-9]+){{0,6}}|{_NUMBER_WORD_PATTERN})(?:\r?[ \n-]\s*+{_NUMBER_WORD_PATTERN}){{0,16}}"
# A name is also a single token: Mary Ann, Jean-Luc, O'Brien, Ada van der Berg.
_NAME_START_PATTERN = r"\p{Lu}(?:['’]\p{Lu})?\p{M}*\p{Ll}"
_NAME_WORD_PATTERN = rf"{_NAME_START_PATTERN}[\p{{L}}\p{{M}}]*+"
_PARTICLES_PATTERN = rf"(?:\s++(?:{'|'.join(NAME_PARTICLES)})){{1,2}}"
_NAME_CONTINUATION_PATTERN = (
    rf"(?:-|\s++)(?={_NAME_START_PATTERN})(?!{_NUMBER_WORD_PATTERN})"
)
_NAME_PATTERN = rf"{_NAME_WORD_PATTERN}(?:(?:{_PARTICLES_PATTERN})?{_NAME_CONTINUATION_PATTERN}{_NAME_WORD_PATTERN})*+"
# Reject the most common separators up front instead of trying each token alternative on them.
_TOKEN_PATTERN = (
    rf"(?![ ,.])(?:{_NUMBER_PATTERN}|{_NAME_PATTERN}|[\p{{L}}\p{{M}}]+|[\p{{Sc}}%°])"
)
# Fraction of an alignment's tokens that must be unchanged for a leak, and for it to count as a direct copy.
_MIN_UNCHANGED_RATIO = 1 / 3
_COPY_UNCHANGED_RATIO = 0.9


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_tokens: int = 13
) -> DataFrame:
    """Check every document for leaked items from ``benchmark``, which has ``item_id`` and ``text`` columns.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``contaminated``, the leaked ``item_ids``, the
    ``matched_tokens`` of the longest leak, and whether any leak is ``reparameterised``. A leak is an alignment of
    at least ``min_tokens`` tokens, or of a whole shorter item, in which at least a third of the tokens are unchanged
    and the slots are consistent. If at least 90% are unchanged, slot consistency is not required. A multi-word
    number or name is one slot, and a name counts as one token for each word it has in the item.
    A partial item with changed values is detected only if its template spans a full ``window``. Punctuation and
    whitespace are ignored outside slots, and copies without punctuation, or in lowercase, uppercase or title case,
    are also detected.

    Null and empty documents are clean, and null and empty items match nothing. A slot-only span matches on its own
    only if one of its windows has the item's values. Null ids pass through, and duplicate rows get the same result;
    a duplicate item counts once. An empty benchmark leaves all documents clean, and empty input returns no rows.
    """
    items = materialize(_build_item_templates(benchmark))
    texts = docs.select(doc_key(docs).alias("doc"), text_or_empty().alias("text"))
    variants = _text_variants(col("text"))
    variant_texts = texts.select("doc", posexplode(variants).alias("reading", "text"))
    candidates = (
        _find_candidate_alignments(variant_texts, items, window, min_tokens)
        .groupBy("doc")
        .agg(collect_list("found").alias("found"))
    )
    tokenized = transform(variants, _tokenize)
    verified = let(
        tokenized,
        lambda tokens: _verify_alignments(col("found"), tokens, window, min_tokens),
    )
    with_leaks = compute_once(
        join_lookup(texts, candidates, ["doc"], "left"),
        leaks=when(col("found").isNotNull(), verified).otherwise(array()),
    )
    return with_leaks.select(
        "doc.*",
        (F.size("leaks") > 0).alias("contaminated"),
        sort_array(array_distinct(col("leaks.item_id"))).alias("item_ids"),
        coalesce(array_max("leaks.matched"), lit(0)).alias("matched_tokens"),
        exists("leaks", lambda leak: leak["changed"] > 0).alias("reparameterised"),
    )


def template(text: Column) -> Column:
    """Return the lowercased tokens with placeholders for slots. Any run of capitalised words is treated as a name."""
    return let(_tokenize(text), _build_template)


def _build_template(tokens: Column) -> Column:
    return zip_with(tokens, transform(tokens, lower), _canonicalize_token)


def _canonicalize_token(token: Column, word: Column) -> Column:
    is_compound = word.contains(" ") | word.contains("\n") | word.contains("-")
    is_spelled_number = word.isin(NUMBER_WORDS) | (
        is_compound & word.rlike(f"^{_NUMBER_WORD_PATTERN}")
    )
    return (
        when(word.between("0", ":") | is_spelled_number, NUMBER)
        .when(word.isin(_UNITS), UNIT)
        .when((token != word) & token.rlike(f"^{_NAME_START_PATTERN}"), NAME)
        .otherwise(word)
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _normalize_token(token: Column) -> Column:
    return regexp_replace(lower(token), r"[\s-]+", " ")


def _is_slot(token: Column) -> Column:
    return token.isin(NUMBER, NAME, UNIT)


def _window_keys(template_tokens: Column, tokens: Column, width: int) -> Column:
    """Return a join key per window: the hash of its template, or of its literal words if it contains only slots."""

    def window_key(template_hash: Column, start: Column) -> Column:
        positions = [start, *(start + offset for offset in range(1, width))]
        has_plain_word = reduce(
            or_, (~_is_slot(get(template_tokens, pos)) for pos in positions)
        )
        return when(has_plain_word, template_hash).otherwise(
            xxhash64(*(_normalize_token(get(tokens, pos)) for pos in positions))
        )

    return transform(ngram_hashes(template_tokens, width), window_key)


def _filter_consecutive_slots(slots: Column, min_length: int) -> Column:
    """Keep the slots in runs of at least ``min_length`` consecutive positions. The input must be sorted by position."""

    def filter_runs(sorted_slots: Column) -> Column:
        def run_indices(slot: Column, first: Column) -> Column:
            last = first + min_length - 1
            return when(
                get(sorted_slots, last)["at"] == slot["at"] + min_length - 1,
                sequence(first, last),
            )

        runs = array_compact(transform(sorted_slots, run_indices))
        return transform(
            array_distinct(flatten(runs)), lambda index: sorted_slots[index]
        )

    return let(slots, filter_runs)


def _text_variants(text: Column) -> Column:
    """Return the lowercased text, for case-insensitive matching, and the original text, in which names become slots.

    A text without a capitalised word has no names, so both variants are equivalent and only one is returned.
    """
    return when(text.rlike(_NAME_START_PATTERN), array(lower(text), text)).otherwise(
        array(lower(text))
    )


def _build_item_templates(benchmark: DataFrame) -> DataFrame:
    """Build templates for each item as written, lowercased (no names) and without punctuation (adjacent names merge)."""
    variant_texts = array(
        "text", lower("text"), array_join(_tokenize(col("text")), " ")
    )
    variants = benchmark.select("item_id", explode(variant_texts).alias("text"))
    parsed = compute_once(
        variants,
        template=template(col("text")),
        words=transform(_tokenize(col("text")), _normalize_token),
    )
    return (
        parsed.where(F.size("words") > 0)
        .drop("text")
        .distinct()
        .withColumn("item", monotonically_increasing_id())
    )


def _find_candidate_alignments(
    texts: DataFrame, items: DataFrame, window: int, min_tokens: int
) -> DataFrame:
    """Return the alignments that may be long enough, with positions relative to a text variant of the document.

    Each has its ``ends``, its number of ``plain`` words, its ``slots``, and the slots in the item's lists (``listed``).
    """
    width = least(F.size("template"), lit(window))
    # An item shorter than a window forms a single window of its own length, so hash documents at those widths too.
    widths = items.agg(collect_set(width)).first()[0] or [window]

    def keys_by_width(tokens: Column) -> Column:
        return let(
            _build_template(tokens),
            lambda doc_template: array(
                *(_window_keys(doc_template, tokens, size) for size in widths)
            ),
        )

    item_keys = _window_keys(col("template"), col("words"), window)
    item_windows = items.select("item", posexplode(item_keys).alias("start", "hash"))
    inverted_index = item_windows.groupBy("hash").agg(
        collect_list(struct("item", "start")).alias("places")
    )
    doc_hashes = let(_tokenize(col("text")), keys_by_width)
    hashes_by_width = texts.select(
        "doc", "reading", explode(doc_hashes).alias("hashes")
    )
    doc_windows = hashes_by_width.select(
        "doc", "reading", posexplode("hashes").alias("at", "hash")
    )
    aligned = (
        join_lookup(doc_windows, inverted_index, ["hash"])
        .select("doc", "reading", "at", inline("places"))
        .groupBy("doc", "reading", "item", (col("at") - col("start")).alias("shift"))
        .agg(collect_set("start").alias("starts"))
    )
    covered = array_distinct(
        flatten(transform("starts", lambda start: sequence(start, start + width - 1)))
    )

    def build_slot(pos: Column) -> Column:
        slot_type = col("template")[pos]
        item_value = col("words")[pos]
        return struct(
            (pos + col("shift")).alias("at"),
            slot_type.alias("kind"),
            item_value.alias("old"),
            when(slot_type == NAME, F.size(split(item_value, " ")))
            .otherwise(1)
            .alias("weight"),
        )

    def extract_slots(positions: Column) -> Column:
        return transform(
            F.filter(positions, lambda pos: _is_slot(col("template")[pos])), build_slot
        )

    list_slots = _filter_consecutive_slots(
        extract_slots(sequence(lit(0), F.size("template") - 1)), window
    )
    alignment = struct(
        "item_id",
        "reading",
        F.size("template").alias("item_size"),
        array(
            col("shift") + array_min("covered"), col("shift") + array_max("covered")
        ).alias("ends"),
        (F.size("covered") - F.size("slots")).alias("plain"),
        "slots",
        "listed",
    )
    return (
        compute_once(
            join_lookup(materialize(aligned), items, ["item"]), covered=covered
        )
        .transform(compute_once, slots=extract_slots(col("covered")), listed=list_slots)
        .where(_is_long_enough(alignment, array_union("slots", "listed"), min_tokens))
        .select("doc", alignment.alias("found"))
    )


def _is_long_enough(alignment: Column, slots: Column, min_tokens: int) -> Column:
    return (alignment["plain"] + _total_slot_weight(slots) >= min_tokens) | (
        alignment["plain"] + F.size(slots) == alignment["item_size"]
    )


def _total_slot_weight(slots: Column) -> Column:
    return aggregate(slots["weight"], lit(0), lambda total, weight: total + weight)


def _verify_alignments(
    alignments: Column, tokens: Column, window: int, min_tokens: int
) -> Column:
    """Return the alignments that are leaks, as is or extended with the item's lists, given each variant's tokens."""

    def score_alignment(alignment: Column) -> Column:
        def token_at(slot: Column) -> Column:
            return get(tokens[alignment["reading"]], slot["at"])

        def matches_slot_type(slot: Column) -> Column:
            return (
                let(
                    token_at(slot),
                    lambda token: _canonicalize_token(token, lower(token)),
                )
                == slot["kind"]
            )

        def fill_slots(slots: Column) -> Column:
            def fill_slot(slot: Column, endpoints: Column) -> Column:
                is_outermost = array_contains(endpoints, slot["at"])
                return slot.withField(
                    "new", _normalize_token(token_at(slot))
                ).withField("outermost", is_outermost)

            positions = concat(alignment["ends"], slots["at"])
            span = array(array_min(positions), array_max(positions))
            return let(
                span,
                lambda endpoints: transform(
                    slots, lambda slot: fill_slot(slot, endpoints)
                ),
            )

        def summarize(slots: Column) -> Column:
            name_slots = F.filter(slots, lambda slot: slot["kind"] == NAME)
            return struct(
                alignment["item_id"].alias("item_id"),
                _is_long_enough(alignment, slots, min_tokens).alias("long_enough"),
                (alignment["plain"] + _total_slot_weight(slots)).alias("matched"),
                _total_slot_weight(
                    F.filter(slots, lambda slot: slot["old"] != slot["new"])
                ).alias("changed"),
                (
                    _has_functional_dependency(slots, "old", "new")
                    & _has_functional_dependency(name_slots, "new", "old")
                ).alias("consistent"),
            )

        extended_slots = array_union(
            alignment["slots"],
            _filter_consecutive_slots(
                F.filter(alignment["listed"], matches_slot_type), window
            ),
        )
        slot_sets = array_distinct(array(alignment["slots"], extended_slots))
        return transform(
            slot_sets,
            lambda slots: let(let(fill_slots(slots), _trim_outer_names), summarize),
        )

    def is_leak(summary: Column) -> Column:
        unchanged_ratio = 1 - summary["changed"] / summary["matched"]
        is_similar = (unchanged_ratio >= _COPY_UNCHANGED_RATIO) | (
            summary["consistent"] & (unchanged_ratio >= _MIN_UNCHANGED_RATIO)
        )
        return summary["long_enough"] & is_similar

    return F.filter(flatten(transform(alignments, score_alignment)), is_leak)


def _trim_outer_names(slots: Column) -> Column:
    """Trim a name at either end of an alignment that was tokenized together with adjacent text, such as a heading.

    The name is reduced to its value at an inner slot, or to the item's original value, if it contains one of them.
    """

    def pad(name: Column) -> Column:
        return concat(lit(" "), name, lit(" "))

    def trim(slot: Column) -> Column:
        inner_values = F.filter(
            slots, lambda other: ~other["outermost"] & (other["old"] == slot["old"])
        )["new"]
        contained_values = F.filter(
            array_append(inner_values, slot["old"]),
            lambda value: pad(slot["new"]).contains(pad(value)),
        )
        trimmed = when(
            slot["outermost"] & (slot["kind"] == NAME), get(contained_values, 0)
        )
        return slot.withField("new", coalesce(trimmed, slot["new"]))

    return transform(slots, trim)


def _has_functional_dependency(
    slots: Column, determinant: str, dependent: str
) -> Column:
    """Check that slots with the same ``determinant`` field always have the same ``dependent`` field."""

    def count_distinct(key_fn: Callable[[Column], Column]) -> Column:
        return F.size(array_distinct(transform(slots, key_fn)))

    return count_distinct(lambda slot: slot[determinant]) == count_distinct(
        lambda slot: concat_ws(" ", slot[determinant], slot[dependent])
    )
