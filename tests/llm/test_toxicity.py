"""Toxicity by compression. The insults are made up for the tests."""

from random import Random

import pytest

from maskline.llm import queries
from maskline.llm.toxicity import score_toxicity, train_toxicity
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

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grubwit", "snarfhead", "blothead", "drekling", "fuzzmonger"]


def generate_toxic_text(seed: int, num_words: int = 60) -> str:
    rng = Random(seed)
    words = generate_text(seed, num_words).split()
    for _ in range(4):
        words.insert(rng.randrange(num_words), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id)
                if doc_id % 4 == 0
                else generate_text(doc_id, 60)
            ),
        )
        for doc_id in range(300)
    ]
    labels = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)),
        (0, 1),
        (-2, 1),
        (-5, None),
        (None, 1),
    ]
    return train_toxicity(
        documents(spark, [*rows, *EDGE_CASE_ROWS]),
        make_df(spark, labels, LABELS_SCHEMA),
    )


def test_classifies_unseen_texts(spark, model):
    rows = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id).upper()
                if doc_id % 2
                else generate_text(doc_id, 90)
            ),
        )
        for doc_id in range(500, 560)
    ]
    scored_df = score_toxicity(documents(spark, rows), model)
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [
        (doc_id, doc_id % 2) for doc_id, _ in rows
    ]


def test_unseen_insult_variants_score_higher_than_short_prefix_matches(spark, model):
    variants, lookalikes = (
        " ".join(f"{insult[:prefix_length]}ish" for insult in INSULTS)
        for prefix_length in (6, 4)
    )
    docs = documents(
        spark,
        [
            (0, f"{variants} {generate_text(0, 40)}"),
            (1, f"{lookalikes} {generate_text(0, 40)}"),
        ],
    )
    (_, variant_score, predicted), (_, lookalike_score, _) = collect_sorted_rows(
        score_toxicity(docs, model)
    )
    assert predicted == 1 and variant_score > lookalike_score


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    toxic_passage = " ".join(generate_toxic_text(seed, 10) for seed in range(15))
    scored_df = score_toxicity(
        documents(
            spark, [(0, VERY_LONG_TEXT), (1, f"{VERY_LONG_TEXT} {toxic_passage}")]
        ),
        model,
    )
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [(0, 0), (1, 1)]


def test_scores_edge_case_rows_as_non_toxic(spark, model):
    scored = collect_sorted_rows(
        score_toxicity(documents(spark, EDGE_CASE_ROWS), model)
    )
    assert [row[0] for row in scored] == sorted(
        row[0] for row in drop_null_ids(EDGE_CASE_ROWS)
    )
    assert all(0 <= score < 0.5 and predicted == 0 for _, score, predicted in scored)
    assert (
        len({score for doc_id, score, _ in scored if doc_id in (-(2**63), -2, -3)}) == 1
    )


@pytest.mark.parametrize("labels, score", [([], 1 / 3), ([(1, 0)], 1 / 4)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, [(1, generate_text(1, 20)), (2, generate_toxic_text(2))])
    model = train_toxicity(docs, make_df(spark, labels, LABELS_SCHEMA))
    assert collect_sorted_rows(score_toxicity(docs, model)) == [
        (1, pytest.approx(score), 0),
        (2, pytest.approx(score), 0),
    ]


def test_empty_input_returns_no_scores(spark):
    docs = documents(spark, [])
    assert (
        collect_sorted_rows(
            score_toxicity(
                docs, train_toxicity(docs, make_df(spark, [(1, 1)], LABELS_SCHEMA))
            )
        )
        == []
    )


def test_query_f1_score_on_held_out_documents(spark, medium_dir):
    labels = read_column_by_id(medium_dir, "labels", "toxic")
    scored = collect_sorted_rows(queries.toxicity_scores(spark, medium_dir))
    outcomes = [
        (labels[i], predicted)
        for i, held_out, _, predicted in scored
        if held_out and i in labels
    ]
    assert len(scored) == len(read_column_by_id(medium_dir, "documents", "text"))
    assert 2 * outcomes.count((1, 1)) / sum(map(sum, outcomes)) >= 0.7
