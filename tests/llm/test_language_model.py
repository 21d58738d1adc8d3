"""Tests for the language model: exact token counts, normalized probabilities and context features."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from maskline.llm import language_model, queries, queries_sql
from maskline.llm.language_model import score_documents, train_language_model
from maskline.llm.maxent import log_probabilities
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    fetch_sql_rows,
    drop_null_ids,
)

WORD_PAIRS = [("if", "then"), ("either", "or"), ("neither", "nor"), ("from", "to")]


def tokenize_text(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def generate_paired_phrases(seed: int, shift: int = 0) -> str:
    """Generate phrases whose last word depends only on the word three positions earlier."""
    rng = Random(seed)
    pair_indices = [rng.randrange(len(WORD_PAIRS)) for _ in range(20)]
    return " ".join(
        f"{WORD_PAIRS[n][0]} {generate_text(rng.random(), 2, 'ka lo')} {WORD_PAIRS[n - shift][1]}"
        for n in pair_indices
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, [(n, generate_paired_phrases(n)) for n in range(900)]),
        tokens_per_trainer=10_000,
    )


@pytest.mark.parametrize("frequent", [50, 2**21], ids=["joined", "broadcast"])
def test_counts_and_unigram_scores_are_exact_with_join_or_broadcast(spark, frequent):
    train_rows = [
        *((n, generate_text(n, 40).title()) for n in range(50)),
        *EDGE_CASE_ROWS,
    ]
    rows = [*train_rows, (99, "KA unseen É é words")]
    counts = Counter(
        token for _, text in drop_null_ids(train_rows) for token in tokenize_text(text)
    )

    def build_expected_row(doc_id: int, tokens: list[bytes]) -> tuple:
        unigram_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        return (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            pytest.approx(unigram_score),
        )

    model = train_language_model(documents(spark, train_rows), frequent=frequent)
    scored = collect_sorted_rows(score_documents(documents(spark, rows), model))
    assert len(model.lexicon.ids) < frequent
    assert [row[:-1] for row in scored] == [
        build_expected_row(i, tokenize_text(text))
        for i, text in sorted(drop_null_ids(rows))
    ]
    assert all(-math.inf < row[-1] < 0 for row in scored)


def test_skip_gram_features_capture_context_beyond_two_words(spark, model):
    matched, mismatched = collect_sorted_rows(
        score_documents(
            documents(
                spark,
                [
                    (0, generate_paired_phrases(1000)),
                    (1, generate_paired_phrases(1000, shift=1)),
                ],
            ),
            model,
        )
    )
    assert matched[-1] > matched[-2] + 20 and matched[-1] > mismatched[-1] + 20


def test_context_distinguishes_infrequent_words_with_shared_prefix(spark):
    frequent_words = " ".join(f"w{n}" for n in range(200))
    texts = (
        [frequent_words] * 120
        + ["hot stove", "cold stone"] * 100
        + [f"st{n}" for n in range(300)]
    )
    model = train_language_model(documents(spark, list(enumerate(texts))))
    matched, mismatched = collect_sorted_rows(
        score_documents(documents(spark, [(0, "hot stove"), (1, "hot stone")]), model)
    )
    assert (
        matched[-2] == pytest.approx(mismatched[-2])
        and matched[-1] > mismatched[-1] + 0.5
    )
    lexicon = model.lexicon
    has_parent = lexicon.depths > 0
    assert (
        lexicon.leaf_mass.reshape(-1, 16).sum(axis=1)[has_parent]
        == lexicon.leaf_mass[lexicon.stems[has_parent]]
    ).all()


def test_next_token_probabilities_sum_to_one(model):
    def compute_probability(next_token: str) -> float:
        tokens = language_model._tokenize(pa.array([f"either ka lo {next_token}"]))
        decisions, leaves, counts = language_model._build_decisions(
            tokens, model.lexicon, 16
        )
        prob_given_leaf = (counts + 1) / model.lexicon.leaf_mass[leaves]
        return (
            np.exp(log_probabilities(model.weights, decisions)[6:8].sum())
            * prob_given_leaf[tokens.codes[3]]
        )

    known_words = {
        word for seed in range(900) for word in generate_paired_phrases(seed).split()
    }
    oov_words = [f"{chr(code)}?" for code in range(0x4E00, 0x5600)]
    oov_word_per_leaf = dict(
        zip(language_model._tokenize(pa.array(oov_words)).ids % 128, oov_words)
    ).values()
    assert sum(
        map(compute_probability, ["", *known_words, *oov_word_per_leaf])
    ) == pytest.approx(1, abs=1e-4)


def test_handles_empty_training_and_scoring_input(spark):
    model = train_language_model(documents(spark, []))
    assert collect_sorted_rows(score_documents(documents(spark, []), model)) == []
    scored = collect_sorted_rows(
        score_documents(documents(spark, [(1, "word")]), model)
    )
    assert scored == [(1, 2, 0, 0, 0.0, pytest.approx(-2 * math.log10(128)))]


def test_query_matches_reference_sql_and_beats_unigram_baseline_on_held_out_documents(
    spark, medium_dir
):
    scored = collect_sorted_rows(queries.language_model_scores(spark, medium_dir))
    expected = fetch_sql_rows(queries_sql.UNIGRAM_SCORES, medium_dir)
    assert [row[:-1] for row in scored] == [
        (*row[:-1], pytest.approx(row[-1], rel=1e-10)) for row in expected
    ]
    assert (
        np.mean(
            [
                score > unigram_score
                for _, held_out, *_, unigram_score, score in scored
                if held_out
            ]
        )
        > 0.95
    )
