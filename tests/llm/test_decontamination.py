"""Template matching of benchmark items. The questions are made up for the tests."""

import re

import pytest

from maskline.llm import queries
from maskline.llm.decontamination import find_contamination
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    read_column_by_id,
    documents,
    generate_text,
    drop_null_ids,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
TRIP_TEMPLATE = (
    "{} walks {} to the market and pays {} for a basket of pears. On the way home {} meets {}, who takes {} of them. "
    "How many pears does {} bring home?"
)
BENCHMARK_ITEMS = [
    (
        1,
        TRIP_TEMPLATE.format(
            "Alice", "3 km", "$4.50", "Alice", "Bob", "seven", "Alice"
        ),
    ),
    (2, generate_text(2, 40)),
    (3, "Which metal melts in a warm hand?"),
    (4, "NAME THE LONGEST RIVER FLOWING THROUGH NORTHERN PATAGONIA AFTER SPRING RAINS"),
    (5, "Yes or no?"),
    (None, generate_text(6, 20)),
    (7, None),
    (8, ""),
    (2, generate_text(2, 40)),
]
UNCONTAMINATED_RESULT = (False, 0, None, False)
CASES = {
    "verbatim": (BENCHMARK_ITEMS[0][1], (True, 1, 1, False)),
    "other numbers, names and units": (
        TRIP_TEMPLATE.format(
            "Mia Park", "1,250 yards", "12 euros", "Park", "Chen", "30", "Park"
        ),
        (True, 1, 1, True),
    ),
    "a name that is not repeated": (
        TRIP_TEMPLATE.format("Mia", "2km", "$1", "Ola", "Chen", "two", "Sam"),
        UNCONTAMINATED_RESULT,
    ),
    "two names made one": (
        TRIP_TEMPLATE.format("Mia", "2km", "$1", "Mia", "Mia", "two", "Mia"),
        UNCONTAMINATED_RESULT,
    ),
    "shouted, with other signs": (
        BENCHMARK_ITEMS[0][1].upper().replace(" T", " | T").replace(". ", "… "),
        (True, 1, 1, False),
    ),
    "a long part": (
        " ".join(BENCHMARK_ITEMS[1][1].split()[10:24]),
        (True, 1, 2, False),
    ),
    "a short part": (
        " ".join(BENCHMARK_ITEMS[1][1].split()[10:20]),
        UNCONTAMINATED_RESULT,
    ),
    "a word put in": (
        " ".join(
            [
                *BENCHMARK_ITEMS[1][1].split()[:9],
                "also",
                *BENCHMARK_ITEMS[1][1].split()[9:18],
            ]
        ),
        (True, 1, 2, False),
    ),
    "an item shorter than a window": (BENCHMARK_ITEMS[2][1], (True, 1, 3, False)),
    "an item without ordinary words": (
        BENCHMARK_ITEMS[3][1].lower(),
        (True, 1, 4, False),
    ),
    "another headline": (
        "FIND THE TALLEST TOWER STANDING BESIDE SOUTHERN ANATOLIA BEFORE WINTER STORMS",
        UNCONTAMINATED_RESULT,
    ),
    "a common phrase": (BENCHMARK_ITEMS[4][1], UNCONTAMINATED_RESULT),
    "an item without an id": (BENCHMARK_ITEMS[5][1], (True, 1, None, False)),
    "two items": (
        f"{BENCHMARK_ITEMS[2][1]} {BENCHMARK_ITEMS[1][1]}",
        (True, 2, 2, False),
    ),
}
RACE_TEMPLATE = "If {} runs {} in {} and {} runs {} in {}, who is faster?"
RELAY_TEMPLATE = (
    "Today, {} runs 5 km, {} 3 km, {} 2 km, {} 6 km, {} 4 km and {} 1 km. Who is ahead?"
)
# Each case pairs an item that is mostly template slots with a variant that has different slot values.
DENSE_CASES = {
    "in the middle": (
        RACE_TEMPLATE.format(
            "Alice", "5 km", "30 minutes", "Bob", "8 km", "40 minutes"
        ),
        RACE_TEMPLATE.format(
            "Mia", "3 miles", "25 minutes", "Chen", "6 miles", "55 minutes"
        ),
    ),
    "at the start": (
        "Tom pays $12 for 3 kg and Ann pays $20 for 4 kg. Who got the better price?",
        "Ola pays 9 euros for 2 lb and Sam pays 15 euros for 5 lb. Who got the better price?",
    ),
    "at the end": (
        "Find the total weight of 5 kg, 3 kg, 20 g, 7 lb, 9 oz",
        "Find the total weight of 1 lb, 2 lb, 11 oz, 4 kg, 6 g",
    ),
    "far from the words on both sides": (
        f"Put the numbers {' '.join(map(str, range(300)))} in order",
        f"Put the numbers {' '.join(map(str, range(500, 800)))} in order",
    ),
    "with repeated names": (
        RELAY_TEMPLATE.format(*["Alice", "Bob"] * 3),
        RELAY_TEMPLATE.format(*["Mia", "Chen"] * 3),
    ),
    "with two words in all": (
        "Alice: 5 km, 30 min. Bob: 8 km, 40 min. Who is slower?",
        "Mia: 2 miles, 1 hour. Chen: 9 miles, 3 hours. Who is slower?",
    ),
    "shorter than a window": ("What is 15% of 80?", "What is 20% of 45?"),
}
DENSE_NON_MATCHES = [
    "If Mia swims 3 miles in 25 minutes and Chen rows 6 miles in 55 minutes, both are tired.",
    "Mia runs 3 miles in 25 minutes and Chen runs home.",
    "Today, Mia runs 5 km, Chen 3 miles, Ola 2 yards, Sam 6 m, Kim 4 feet and Lee 1 cm. Who is ahead?",
    " ".join(map(str, range(500, 800))),
    "Rent is 20% of 45",
]


@pytest.fixture(scope="module")
def verdicts(spark) -> list[tuple]:
    rows = [
        (n, f"{generate_text(100 + n, 30)} {text} {generate_text(200 + n, 30)}")
        for n, (text, _) in enumerate(CASES.values())
    ]
    split_item_rows = [
        (101, " ".join(BENCHMARK_ITEMS[1][1].split()[:7])),
        (102, " ".join(BENCHMARK_ITEMS[1][1].split()[7:14])),
    ]
    docs_df = documents(
        spark,
        [
            *rows,
            (100, f"{VERY_LONG_TEXT} {BENCHMARK_ITEMS[1][1]}"),
            *split_item_rows,
            rows[0],
            *EDGE_CASE_ROWS,
        ],
    )
    result_df = find_contamination(
        docs_df, make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    )
    return collect_sorted_rows(
        result_df, "doc_id", "contaminated", "n_items", "item_id", "reparameterised"
    )


@pytest.mark.parametrize("doc_id, case", list(enumerate(CASES)))
def test_matches_passages_by_template_and_slots(verdicts, doc_id, case):
    assert {row[1:] for row in verdicts if row[0] == doc_id} == {CASES[case][1]}


def test_flags_match_at_end_of_long_text_but_not_edge_case_rows(verdicts):
    assert (100, True, 1, 2, False) in verdicts
    assert [row[0] for row in verdicts].count(0) == 2
    edge_case_results = [row for row in verdicts if not 0 <= row[0] <= 100]
    assert edge_case_results == sorted(
        (row[0], *UNCONTAMINATED_RESULT)
        for row in [*drop_null_ids(EDGE_CASE_ROWS), (101,), (102,)]
    )


@pytest.fixture(scope="module")
def dense_verdicts(spark) -> dict[int, tuple]:
    rows = list(enumerate(DENSE_NON_MATCHES, 300))
    for n, (item, variant) in enumerate(DENSE_CASES.values()):
        rows += [
            (n, item),
            (100 + n, variant),
            (
                200 + n,
                f"{generate_text(n, 30)} 7 kg {variant} 8 kg {generate_text(50 + n, 30)}",
            ),
        ]
    benchmark_df = make_df(
        spark,
        [(n, item) for n, (item, _) in enumerate(DENSE_CASES.values())],
        BENCHMARK_SCHEMA,
    )
    return {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            find_contamination(documents(spark, rows), benchmark_df)
        )
    }


@pytest.mark.parametrize("n", range(len(DENSE_CASES)), ids=list(DENSE_CASES))
def test_slot_dense_item_has_same_coverage_when_reparameterised(dense_verdicts, n):
    *verbatim_result, matched_tokens, reparameterised = dense_verdicts[n]
    assert verbatim_result == [True, 1, n] and not reparameterised
    assert (
        dense_verdicts[100 + n]
        == dense_verdicts[200 + n]
        == (True, 1, n, matched_tokens, True)
    )


def test_ignores_dense_passages_with_different_words_too_few_tokens_or_inconsistent_slots(
    dense_verdicts,
):
    assert [
        text for n, text in enumerate(DENSE_NON_MATCHES, 300) if dense_verdicts[n][0]
    ] == []


def test_name_matches_slot_when_another_item_uses_it_as_a_literal(spark):
    apples_template = (
        "{} has 5 apples and gives 2 apples to {}. How many apples does {} have left?"
    )
    stamps_template = "On Monday, {} sells 9 stamps to {}. The next day {} buys 4 back. The rest stay with {} for good."
    items = [
        (1, apples_template.format("Alice", "Bob", "Alice")),
        (2, stamps_template.format("Will", "May", "Will", "May")),
        (3, "Explain how a waiter will mark the bill so that guests may split it."),
    ]
    cases = [
        (apples_template.format("Mark", "Bill", "Mark"), (True, 1, 1, True)),
        (
            apples_template.format("Mark Chen", "Dr. Bill May", "Chen"),
            (True, 1, 1, True),
        ),
        (apples_template.format("Mark", "Mark", "Mark"), UNCONTAMINATED_RESULT),
        (apples_template.format("Mia", "Mia", "Mia"), UNCONTAMINATED_RESULT),
        (apples_template.format("mark", "bill", "mark"), UNCONTAMINATED_RESULT),
        (items[1][1], (True, 1, 2, False)),
        (items[1][1].lower(), (True, 1, 2, False)),
        (stamps_template.format("Mia", "Chen", "Mia", "Chen"), (True, 1, 2, True)),
        (stamps_template.format("Bill", "Mark", "Bill", "Mark"), (True, 1, 2, True)),
        (stamps_template.format("Mia", "Chen", "Ola", "Sam"), UNCONTAMINATED_RESULT),
    ]
    docs_df = documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    result_df = find_contamination(docs_df, make_df(spark, items, BENCHMARK_SCHEMA))
    expected = [(n, *result) for n, (_, result) in enumerate(cases)]
    assert (
        collect_sorted_rows(
            result_df, "doc_id", "contaminated", "n_items", "item_id", "reparameterised"
        )
        == expected
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert find_contamination(
        documents(spark, []), make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    ).isEmpty()
    result_df = find_contamination(
        documents(spark, BENCHMARK_ITEMS[:1]), make_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(result_df) == [(1, False, 0, None, 0, False)]


def test_query_matches_13_gram_overlap_reference(spark, medium_dir):
    def extract_ngrams(text: str) -> set:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[start:] for start in range(13))))

    benchmark_ngrams = set().union(
        *map(
            extract_ngrams, read_column_by_id(medium_dir, "benchmark", "text").values()
        )
    )
    expected = [
        (i, bool(extract_ngrams(text) & benchmark_ngrams))
        for i, text in read_column_by_id(medium_dir, "documents", "text").items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert collect_sorted_rows(
        queries.benchmark_contamination(spark, medium_dir), "doc_id", "contaminated"
    ) == sorted(expected)
