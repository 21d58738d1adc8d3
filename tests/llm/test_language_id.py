"""Tests for language identification on synthetic languages and against brute-force enumeration of label sequences."""

from itertools import pairwise, product

import numpy as np
import pytest

from maskline.llm import queries
from maskline.llm.chains import forward_backward
from maskline.llm.language_id import identify_languages, train_language_id
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    read_column_by_id,
    documents,
    generate_text,
    records,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "ka": "ka lo mi nu pe ra si to vu we",
    "zh": "zhu éch bry ghö fdä xq",
    "кн": "кни га сло во мир да",
}


def generate_language_text(lang: str, seed: int, num_words: int) -> str:
    return generate_text(seed, num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    languages = list(SYLLABLES) * 30
    rows = [
        (
            n,
            f"{generate_language_text(lang, n, 20)} okay {generate_language_text(lang, -n, 20)}",
            lang,
        )
        for n, lang in enumerate(languages)
    ]
    invalid_rows = [
        (100, generate_language_text("ka", 0, 50), None),
        (101, None, "xx"),
        (102, "12 + 3", "xx"),
        (None, "word", "xx"),
    ]
    return train_language_id(
        documents(spark, [*rows, rows[0], *invalid_rows], LABELLED_SCHEMA)
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 3, 8, 10])
    potentials = rng.random((10, 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros((10, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        paths = np.array(list(product(range(3), repeat=end - start)))
        weights = potentials[range(start, end), paths].prod(axis=1)
        weights *= transitions[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[range(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    assert forward_backward(potentials, transitions, offsets) == (
        pytest.approx(marginals),
        pytest.approx(transition_counts),
    )


def test_labels_mixed_language_spans_and_resolves_shared_words_from_context(
    spark, model
):
    segments = [("ka", 300), ("кн", 4), ("zh", 20), ("ka", 6)]
    text = ", ".join(
        f"{generate_language_text(lang, 500, size // 2)} okay {generate_language_text(lang, 501, size // 2)}"
        for lang, size in segments
    )
    (row,) = records(identify_languages(documents(spark, [(1, text)]), model))
    spans = [tuple(span.values()) for span in row["spans"]]
    assert spans == [(0, 301, "ka"), (301, 5, "кн"), (306, 21, "zh"), (327, 7, "ka")]
    assert (row["lang_pred"], row["score"]) == (
        "ka",
        pytest.approx(308 / 334, abs=0.01),
    )
    assert (
        model.languages == sorted(SYLLABLES)
        and (model.transitions.argmax(axis=1) == range(3)).all()
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_sorted_rows(
        identify_languages(
            documents(spark, [*EDGE_CASE_ROWS, (5, "12 + 3 = 😀")]), model
        ).drop("spans")
    )
    assert [
        (doc_id, score) for doc_id, lang, score in predictions if lang == "und"
    ] == [(doc_id, 0.0) for doc_id in (-(2**63), -3, -2, 5)]
    assert [
        doc_id for doc_id, lang, score in predictions if lang == "ka" and score > 0.99
    ] == [-5, -5, 2**63 - 1]
    assert len(predictions) == 8


@pytest.mark.parametrize(
    "rows, answer", [([], ("und", 0.0)), ([(1, "word", "xx")], ("xx", 1.0))]
)
def test_predicts_when_trained_on_zero_or_one_language(spark, rows, answer):
    model = train_language_id(documents(spark, rows, LABELLED_SCHEMA))
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "some words")]), model),
        "lang_pred",
        "score",
    ) == [answer]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    true_labels = read_column_by_id(medium_dir, "documents", "lang")
    predictions = collect_sorted_rows(
        queries.predicted_languages(spark, medium_dir),
        "doc_id",
        "held_out",
        "lang_pred",
    )
    assert len(predictions) == len(true_labels)
    assert (
        np.mean(
            [
                true_labels[doc_id] == lang
                for doc_id, held_out, lang in predictions
                if held_out
            ]
        )
        > 0.98
    )
