"""Tests that training samples respect their size and label limits."""

from collections import Counter

import pytest

from maskline.llm.documents import MAX_LABELS, sample_texts, select_texts
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import documents


def test_sample_respects_row_and_size_limits_with_duplicates_and_long_texts(spark):
    rows = [
        *((n, "x" * 10) for n in range(200)),
        *[(200, "y" * 10)] * 500,
        (201, "z" * 10_000),
    ]
    texts_df = select_texts(documents(spark, rows))
    assert sample_texts(texts_df, 30, 10_000).count() == 30
    sample = collect_sorted_rows(sample_texts(texts_df, 1_000, 505))
    assert len(sample) == 50 and sample == collect_sorted_rows(
        sample_texts(texts_df.coalesce(1), 1_000, 505)
    )
    assert sample_texts(texts_df, 1_000, 10_000).count() == 201


def test_sample_balances_rare_and_common_labels(spark):
    texts_df = select_texts(documents(spark, [(n, "text") for n in range(3_000)]))
    labels_df = make_df(
        spark,
        [(n, "rare" if n < 150 else "common") for n in range(2_900)],
        "doc_id bigint, label string",
    )
    label_counts = Counter(
        collect_sorted_rows(sample_texts(texts_df, 200, 10_000, labels_df), "label")
    )
    assert label_counts.total() == 200 and 80 <= label_counts["rare",] <= 120


def test_rejects_too_many_labels(spark):
    labels_df = make_df(
        spark, [(n, n) for n in range(MAX_LABELS + 1)], "doc_id bigint, label int"
    )
    with pytest.raises(ValueError, match="labels"):
        sample_texts(
            select_texts(documents(spark, [(n, "text") for n in range(300)])),
            10,
            100,
            labels_df,
        )
