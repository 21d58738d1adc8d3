"""The quality classifier and its site priors. The sites are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from maskline.llm import quality, queries
from maskline.llm.quality import score_quality, parse_host_and_path, train_quality
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    read_column_by_id,
    documents,
    generate_text,
    records,
    drop_null_ids,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
PAGES_SCHEMA = "doc_id bigint, text string, url string"
BORDERLINE_TEXT = generate_text(0, 30) + " " + generate_text(0, 30).replace(" ", " | ")


def generate_low_quality_text(seed: int) -> str:
    return generate_text(seed, 60).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def weights(spark):
    texts = [
        (
            (generate_text(n, 60) if n % 2 else generate_low_quality_text(n))
            if n < 200
            else BORDERLINE_TEXT
        )
        for n in range(300)
    ]
    labels = [*((n, n % 2) for n in range(300)), (1, 1), (-5, None), (None, 0)]
    return train_quality(
        documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]),
        make_df(spark, labels, LABELS_SCHEMA),
    )


def test_borderline_score_follows_site_prior_weighted_by_evidence(
    spark, as_on_a_cluster, weights
):
    sites = {
        "good.example/a": (30, 0),
        "good.example/b": (30, 0),
        "bad.example/a": (0, 30),
        "bad.example/b": (0, 30),
    }
    sites |= {
        "mixed.example/news": (28, 2),
        "mixed.example/ads": (2, 28),
        "sparse.example/a": (0, 1),
    }
    pages = [
        (generate_text(n, 60) if n < good else generate_low_quality_text(n), s)
        for s, (good, bad) in sites.items()
        for n in range(good + bad)
    ]
    test_sites = [
        "good.example/a",
        "good.example/new",
        "new.example/a",
        "sparse.example/a",
        "bad.example/a",
    ]
    test_sites += ["mixed.example/news", "mixed.example/ads"]
    rows = [
        (n, text, f"https://{site}/{n}")
        for n, (text, site) in enumerate(
            [(BORDERLINE_TEXT, s) for s in test_sites] + pages
        )
    ]
    scored = records(
        score_quality(
            documents(spark, rows, PAGES_SCHEMA),
            weights,
            *parse_host_and_path(F.col("url")),
        )
    )

    good_path, good_host, unknown, sparse, bad_path, news, ads = (
        row["score"] for row in scored[: len(test_sites)]
    )
    assert (
        unknown
        == pytest.approx(scored[0]["document_score"])
        == pytest.approx(0.5, abs=0.05)
    )
    assert good_path > good_host > unknown > sparse > bad_path
    assert news > 0.8 and ads < 0.2


def test_recovers_host_and_path_variance_components(spark):
    rng, path_stats = np.random.default_rng(0), []
    for host, effect in enumerate(rng.normal(0.6, 0.1, 1_500)):
        for path in range(rng.integers(1, 6)):
            scores = rng.normal(effect + rng.normal(0, 0.05), 0.2, rng.integers(1, 30))
            path_stats.append(
                (
                    str(host),
                    str(path),
                    float(len(scores)),
                    scores.sum(),
                    scores @ scores,
                )
            )
    components = quality._estimate_variance_components(
        make_df(
            spark, path_stats, "host string, path string, n double, s double, ss double"
        )
    )
    assert components == pytest.approx((0.6, 0.1**2, 0.05**2, 0.2**2), rel=0.1)


def test_parses_host_and_top_level_directory_from_url(spark):
    urls = [
        "https://WWW.Shop.example:8080/de/a/b?x=1",
        "http://shop.example/page.html",
        "no url",
        None,
    ]
    sites_df = make_df(spark, [(url,) for url in urls], "url string").select(
        *parse_host_and_path(F.col("url"))
    )
    assert collect_sorted_rows(sites_df) == [
        (None, None),
        (None, None),
        ("shop.example", ""),
        ("shop.example", "de"),
    ]


@pytest.mark.parametrize("host", [None, "one.example"])
def test_scores_edge_case_rows_with_or_without_host(spark, weights, host):
    scored = records(
        score_quality(
            documents(spark, EDGE_CASE_ROWS), weights, F.lit(host), F.lit(None)
        )
    )
    assert [row["doc_id"] for row in scored] == sorted(
        row[0] for row in drop_null_ids(EDGE_CASE_ROWS)
    )
    assert all(
        row["score"] == pytest.approx(row["document_score"]) and 0 <= row["score"] <= 1
        for row in scored
    )


def test_empty_training_set_uses_prior_and_empty_input_returns_no_scores(spark):
    weights = train_quality(documents(spark, []), make_df(spark, [], LABELS_SCHEMA))
    site_cols = (F.lit("host"), F.lit("path"))
    assert (
        collect_sorted_rows(score_quality(documents(spark, []), weights, *site_cols))
        == []
    )
    assert score_quality(
        documents(spark, [(1, generate_low_quality_text(1))]), weights, *site_cols
    ).first().score == pytest.approx(2 / 3)


def test_query_accuracy_on_held_out_documents(spark, medium_dir):
    labels = read_column_by_id(medium_dir, "labels", "quality")
    scored = collect_sorted_rows(
        queries.quality_scores(spark, medium_dir), "doc_id", "held_out", "predicted"
    )
    assert (
        np.mean(
            [
                labels[i] == predicted
                for i, held_out, predicted in scored
                if held_out and i in labels
            ]
        )
        > 0.95
    )
