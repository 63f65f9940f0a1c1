"""Test that contamination is detected despite changed numbers, names and units, without flagging clean documents.

All benchmark items are synthetic.
"""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import array_join, col

from quayside.llm.decontamination import detect_contamination, template
from quayside.llm.queries import benchmark_contamination
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    frame,
    create_numbered_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    collect,
    get_physical_plan,
    read_table_rows,
    collect_sorted_tuples,
)

QUESTION_TEMPLATE = "{} buys {} {} of flour and gives {} a bag of {} {}, so how much does {} have left of the {} for {}?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Alice", 12, "kg", "Bob", 5, "kg", "Alice", 12, "Bob"
)
SHORT_BENCHMARK_ITEM = "is 17 a prime number"
# Case name -> (text, expected benchmark item IDs, expected reparameterised flag).
CASES = {
    "copy": (BENCHMARK_ITEM, [0], False),
    "respaced": (BENCHMARK_ITEM.replace(" ", " |\n"), [0], False),
    "capitals": (BENCHMARK_ITEM.upper(), [0], False),
    "small letters": (BENCHMARK_ITEM.lower(), [0], False),
    "title case": (BENCHMARK_ITEM.title(), [0], False),
    "titled, new values": (
        QUESTION_TEMPLATE.format(
            "Alice", 7, "g", "Bob", 2, "g", "Alice", 7, "Bob"
        ).title(),
        [0],
        True,
    ),
    "particles": (
        QUESTION_TEMPLATE.format(
            "Jo de la Rue", 7, "g", "Li", 2, "g", "Jo de\nla Rue", 7, "Li"
        ),
        [0],
        True,
    ),
    "particles split": (
        QUESTION_TEMPLATE.format(
            "Jo van Ek", 7, "g", "Li", 2, "g", "Jo von Ek", 7, "Li"
        ),
        [],
        False,
    ),
    "new values": (
        QUESTION_TEMPLATE.format(
            "Émile", "1,200.5", "lbs", "Li", "six", "lbs", "Émile", "1,200.5", "Li"
        ),
        [0],
        True,
    ),
    "spelled": (
        QUESTION_TEMPLATE.format(
            "Ann", "Sixty-two", "g", "Li", "2 million", "g", "Ann", "sixty-two", "Li"
        ),
        [0],
        True,
    ),
    "spelled apart": (
        QUESTION_TEMPLATE.format(
            "Ann", "sixty-two", "g", "Li", 2, "g", "Ann", "sixty-six", "Li"
        ),
        [],
        False,
    ),
    "names swapped": (
        QUESTION_TEMPLATE.format("Bob", 12, "kg", "Alice", 5, "kg", "Bob", 12, "Alice"),
        [0],
        True,
    ),
    "long names": (
        QUESTION_TEMPLATE.format(
            "Mary Ann", 7, "g", "Jo O'Dea", 2, "g", "Mary\nAnn", 7, "Jo O'Dea"
        ),
        [0],
        True,
    ),
    "long names split": (
        QUESTION_TEMPLATE.format("Mary Ann", 7, "g", "Li", 2, "g", "Mary Lou", 7, "Li"),
        [],
        False,
    ),
    "under a heading": (
        f"Exercise\n{QUESTION_TEMPLATE.format('Ann', 7, 'g', 'Li', 2, 'g', 'Ann', 7, 'Li')}",
        [0],
        True,
    ),
    "copy under a heading": (f"Exercise\n{BENCHMARK_ITEM}", [0], False),
    "one slip": (
        QUESTION_TEMPLATE.format("Alice", 12, "kg", "Bob", 5, "kg", "Alice", 13, "Bob"),
        [0],
        True,
    ),
    "a name splits": (
        QUESTION_TEMPLATE.format("Ann", 7, "g", "Li", 2, "g", "Eve", 7, "Li"),
        [],
        False,
    ),
    "a number splits": (
        QUESTION_TEMPLATE.format("Ann", 7, "g", "Li", 2, "g", "Ann", 9, "Li"),
        [],
        False,
    ),
    "two names merge": (
        QUESTION_TEMPLATE.format("Ann", 7, "g", "Ann", 2, "g", "Ann", 7, "Ann"),
        [],
        False,
    ),
    "other slot types": (
        QUESTION_TEMPLATE.format(1, "Ann", 2, "kg", "Li", 2, 1, "Ann", "kg"),
        [],
        False,
    ),
    "thirteen tokens": (" ".join(BENCHMARK_ITEM.split()[5:18]), [0], False),
    "twelve tokens": (" ".join(BENCHMARK_ITEM.split()[5:17]), [], False),
    "short item": ("is 91 a prime number", [1], True),
    "both, one twice": (
        f"{BENCHMARK_ITEM} {SHORT_BENCHMARK_ITEM} {BENCHMARK_ITEM}",
        [0, 1],
        False,
    ),
    "only slots": ("Tom 4 km Sue 9 cm", [], False),
}


def test_template_masks_names_numbers_and_units(spark):
    text = "Zoé ran 3.5 km for $20 in TWO hours, as NASA said."
    actual = (
        create_numbered_df(spark, [text])
        .select(array_join(template(col("text")), " "))
        .first()[0]
    )
    assert (
        actual
        == "<name> ran <number> <unit> for <unit> <number> in <number> <unit> as nasa said"
    )


def test_multiword_number_becomes_one_placeholder(spark):
    text = "two hundred\nsixty-six tenants, 3 million onerous rules, one, two tenses"
    actual = (
        create_numbered_df(spark, [text])
        .select(array_join(template(col("text")), " "))
        .first()[0]
    )
    assert actual == "<number> tenants <number> onerous rules <number> <number> tenses"


def test_multiword_name_becomes_one_placeholder(spark):
    text = (
        f"Mary Ann met Jean-Luc O'Brien, Bob Twenty-two times, {'Very ' * 50_000}often"
    )
    actual = (
        create_numbered_df(spark, [text])
        .select(array_join(template(col("text")), " "))
        .first()[0]
    )
    assert actual == "<name> met <name> <name> <number> times <name> often"


def test_detects_copy_without_punctuation_between_names(spark):
    item = "A parcel goes to Bob. Alice sends it on to Rome, Italy. Who gets it last?"
    result_df = detect_contamination(
        create_numbered_df(spark, [re.sub("[.,?]", "", item)]),
        create_numbered_df(spark, [item], "benchmark"),
    )
    assert collect_sorted_tuples(result_df, "contaminated", "reparameterised") == [
        (True, False)
    ]


def test_matched_tokens_counts_each_word_of_multiword_name(spark):
    span = "the River Trading Company of New South Harbour sold to Mary Ann Lee"
    items = [
        "Who Wrote The Long Winter in 1940",
        f"it is said that {span} all of its ships and most of its land",
    ]
    # The span alone has seven template tokens, one fewer than the window size.
    expected = {
        "we saw Paris in 1999": 0,
        items[0]: 7,
        f"that {span}": 14,
        span: 13,
        span[4:]: 0,
    }
    result_df = detect_contamination(
        create_numbered_df(spark, expected),
        create_numbered_df(spark, items, "benchmark"),
    )
    assert collect_sorted_tuples(result_df, "doc_id", "matched_tokens") == list(
        enumerate(expected.values())
    )


def test_detects_every_13gram_in_list_of_names(spark):
    item_words = (
        "the prize went to Ada van der Berg, Jo de la Rue and Li von Ek and not to Mary Ann Lee, Tom Fox, Sue Day, "
        "Bo Kim, Eve Ray, Max Roe or Ian Poe as some had hoped"
    ).split()
    ngrams = [
        " ".join(item_words[start : start + 13])
        for start in range(len(item_words) - 12)
    ]
    docs_df = create_numbered_df(
        spark,
        [
            f"{generate_text(ngram, 7)} {ngram} {generate_text(ngram[::-1], 7)}"
            for ngram in ngrams
        ],
    )
    result_df = detect_contamination(
        docs_df, create_numbered_df(spark, [" ".join(item_words)], "benchmark")
    )
    assert collect_sorted_tuples(result_df, "doc_id", "contaminated") == [
        (n, True) for n in range(len(ngrams))
    ]


def test_items_with_long_lists_of_numbers(spark):
    def make_number_list(first: int, count: int) -> str:
        return ", ".join(str(first + 7 * step) for step in range(count))

    median_item = "Find the median of 3, 7, 9, 12, 15, 18, 21, 24, 27, 30"
    prefix = "put all of these in order from the smallest to the largest"
    items = [
        median_item,
        f"add up {make_number_list(100, 60)}",
        "12 + 34 = 46",
        f"{prefix} {make_number_list(1000, 40)}",
    ]
    expected = {
        median_item: ([0], 14, False),
        median_item.replace("18", "19"): ([0], 14, True),
        median_item.removesuffix(", 27, 30"): ([], 0, False),
        f"Find the median of {make_number_list(2000, 10)}": ([], 0, False),
        items[1]: ([1], 62, False),
        make_number_list(170, 13): ([1], 13, False),
        make_number_list(170, 12): ([], 0, False),
        make_number_list(2000, 60): ([], 0, False),
        items[2]: ([2], 3, False),
        "12 + 35 = 47": ([], 0, False),
        f"{prefix} {make_number_list(2000, 40)}": ([3], 19, True),
    }
    docs_df = create_numbered_df(
        spark,
        [
            f"{generate_text(text, 9)} {text} {generate_text(text[::-1], 9)}"
            for text in expected
        ],
    )
    result_df = detect_contamination(
        docs_df, create_numbered_df(spark, items, "benchmark")
    )
    rows = collect_sorted_tuples(
        result_df, "doc_id", "item_ids", "matched_tokens", "reparameterised"
    )
    assert {text: row[1:] for text, row in zip(expected, rows, strict=True)} == expected


def test_copy_detection_is_case_insensitive(spark):
    passage = generate_text("passage", 30).replace(".", "")
    items = [
        SHORT_BENCHMARK_ITEM,
        "What is the capital of France?",
        passage,
        "how far did alice walk to meet bob in paris",
    ]
    expected = {
        "Is 17 a prime number?": ([0], False),
        "Is 91 a prime number?": ([0], True),
        "What Is The Capital Of France?": ([1], False),
        " ".join(passage.split()[5:18]).capitalize(): ([2], False),
        " ".join(passage.split()[5:17]).capitalize(): ([], False),
        "How far did Alice walk to meet Bob in Paris?": ([3], False),
    }
    docs_df = create_numbered_df(
        spark,
        [
            f"{generate_text(text, 8)} {text} {generate_text(text[::-1], 8)}"
            for text in expected
        ],
    )
    rows = collect_sorted_tuples(
        detect_contamination(docs_df, create_numbered_df(spark, items, "benchmark")),
        "doc_id",
        "item_ids",
        "reparameterised",
    )
    assert {text: row[1:] for text, row in zip(expected, rows, strict=True)} == expected


def test_detects_reparameterised_questions(spark, either_path):
    docs_df = create_numbered_df(
        spark,
        [
            f"{generate_text(name, 30)} {text} {generate_text(text, 30)}"
            for name, (text, *_) in CASES.items()
        ],
    )
    result_df = detect_contamination(
        docs_df,
        create_numbered_df(
            spark,
            [BENCHMARK_ITEM, SHORT_BENCHMARK_ITEM, "Ann 1 kg Bob 2 g"],
            "benchmark",
        ),
    )
    assert "Python" not in get_physical_plan(result_df)
    rows = collect_sorted_tuples(
        result_df, "doc_id", "contaminated", "item_ids", "reparameterised"
    )
    actual = {name: row[1:] for name, row in zip(CASES, rows, strict=True)}
    assert actual == {
        name: (bool(item_ids), item_ids, reparameterised)
        for name, (_, item_ids, reparameterised) in CASES.items()
    }


def test_full_corpus_matches_ngram_overlap_reference(spark, corpus, corpus_documents):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    ngrams_by_item = {
        row["item_id"]: extract_ngrams(row["text"])
        for row in read_table_rows(corpus, "benchmark")
    }
    expected = {}
    for doc_id, doc in corpus_documents.items():
        doc_ngrams = extract_ngrams(doc["text"])
        expected[doc_id] = [
            item_id
            for item_id, item_ngrams in ngrams_by_item.items()
            if doc_ngrams & item_ngrams
        ]
    assert any(expected.values())
    assert (
        dict(
            collect_sorted_tuples(
                benchmark_contamination(spark, corpus), "doc_id", "item_ids"
            )
        )
        == expected
    )


def test_handles_edge_case_rows(spark, odd_docs):
    suffix = " ".join(generate_text("long", 30_000).split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, suffix),
        (3, suffix),
        (4, generate_text("again", 15)),
        (None, generate_text("nameless", 64)),
    ]
    result_df = detect_contamination(
        odd_docs,
        with_clashing_columns(
            frame(spark, [*items, (5, generate_text("one", 13))], "benchmark")
        ),
    )
    matched_tokens = {
        generate_text("long", 30_000): 20,
        generate_text("again", 64): 15,
        generate_text("nameless", 64): 64,
        generate_text("one", 64): 13,
    }
    expected = [
        (doc_id, text in matched_tokens, matched_tokens.get(text, 0))
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(
        collect_sorted_tuples(result_df, "doc_id", "contaminated", "matched_tokens")
    ) == Counter(expected)


@pytest.mark.parametrize(
    ("texts", "items"), [([BENCHMARK_ITEM], []), ([], [BENCHMARK_ITEM])]
)
def test_handles_empty_corpus_or_benchmark(spark, texts, items):
    result_df = detect_contamination(
        create_numbered_df(spark, texts), create_numbered_df(spark, items, "benchmark")
    )
    assert [row["contaminated"] for row in collect(result_df)] == [False] * len(texts)
