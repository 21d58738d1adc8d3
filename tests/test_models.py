"""Models against held-out labels, brute force and their optimality conditions. All people are made up for the tests."""

import math
from collections import Counter
from random import Random

import pytest

from maskline.models import (
    country_imputer,
    duplicate_matcher,
    plausibility,
    propensity,
    two_way_logit,
)
from maskline.queries import models, shared_sql
from maskline.queries.defaults import HOLDOUT_START, LAST_WEEK, REPORT_CONFIG
from maskline.sources.store import Store
from maskline.sources.tables import read_table
from tests.builders import make_df, make_person, place, make_typed_df
from tests.comparison import run_duckdb_query, collect_sorted_rows

SEGMENTS_SCHEMA = (
    "country string, age_group string, person_count bigint, gmail_count bigint"
)


def test_matcher_is_accurate_on_holdout_and_symmetric(spark, medium_dir, tmp_path):
    reviews_df, typed_df = (
        read_table(spark, medium_dir, name)
        for name in ("pair_reviews", "typed_records")
    )
    scored_df = duplicate_matcher.train_and_test(
        reviews_df, typed_df, HOLDOUT_START, str(tmp_path)
    )
    confusion = Counter(
        collect_sorted_rows(scored_df.dropna(), "is_match", "same_person")
    )
    store = Store(spark, str(tmp_path))
    metrics = store.read_document("quality")
    assert (
        metrics["accuracy"]
        == (confusion[True, True] + confusion[False, False]) / confusion.total()
        >= 0.95
    )
    assert metrics["precision"] == confusion[True, True] / (
        confusion[True, True] + confusion[True, False]
    )
    assert metrics["recall"] == confusion[True, True] / (
        confusion[True, True] + confusion[False, True]
    )

    swapped_df = scored_df.selectExpr("review_id", "seq_b AS seq_a", "seq_a AS seq_b")
    rescored_df = duplicate_matcher.score(
        duplicate_matcher.compare_pairs(swapped_df, typed_df), store
    )
    assert collect_sorted_rows(
        rescored_df, "review_id", "match_score"
    ) == collect_sorted_rows(scored_df, "review_id", "match_score")


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_matcher_scores_every_holdout_pair_of_known_records(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    holdout_sql = """
        SELECT review_id FROM pair_reviews WHERE reviewed_at >= TIMESTAMPTZ '2025-04-05 00:00:00+00'
        AND seq_a IN (SELECT seq FROM typed_records) AND seq_b IN (SELECT seq FROM typed_records) ORDER BY 1
    """
    rows = collect_sorted_rows(models.learn_duplicate_matcher(spark, data_dir))
    assert [row[0] for row in rows] == run_duckdb_query(holdout_sql, data_dir)[
        0
    ].to_pylist()
    assert all(
        0 <= score <= 1 and is_match == (score >= 0.5) for *_, score, is_match in rows
    )


@pytest.mark.parametrize("verdicts", [[True], [False, False], [True, False], [None]])
def test_matcher_handles_single_class_or_tiny_training_sets(spark, tmp_path, verdicts):
    typed_df = make_typed_df(spark, [make_person(), make_person(), {}])
    rows = [(0, seq, label) for seq, label in enumerate(verdicts, 1)]
    features_df = duplicate_matcher.compare_pairs(
        make_df(spark, rows, "seq_a long, seq_b long, same_person boolean"), typed_df
    )
    scored_df = duplicate_matcher.score(
        features_df, duplicate_matcher.train(features_df, str(tmp_path))
    )
    for label, score in collect_sorted_rows(scored_df, "same_person", "match_score"):
        assert score == 0.5 if label is None else abs(score - label) < 0.5


def test_match_weights_equal_reference_em_fit_on_individual_pairs(spark, any_data_dir):
    fields = {
        "birthday": "birthday",
        "email": shared_sql.lower("email"),
        "firstname": shared_sql.lower("firstname"),
        "phone": shared_sql.extract_digits("phone"),
        "street": "address.street",
    }
    agreements = ", ".join(
        f"({value} = lag({value}) OVER block) IS TRUE AS {name}"
        for name, value in fields.items()
    )
    sql = f"""
        SELECT {agreements} FROM typed_records WHERE lastname IS NOT NULL AND address.country IS NOT NULL
        WINDOW block AS (PARTITION BY {shared_sql.lower("lastname")}, address.country ORDER BY seq)
        QUALIFY row_number() OVER block > 1
    """
    pairs = run_duckdb_query(sql, any_data_dir).to_pylist()

    def clamp(value):
        return min(max(value, 0.000001), 0.999999)

    def likelihood(pair, probs):
        return math.prod(
            probs[name] if pair[name] else 1 - probs[name] for name in fields
        )

    def estimate_agreement_probs(weights):
        return {
            name: clamp(
                sum(w for w, pair in zip(weights, pairs) if pair[name]) / sum(weights)
            )
            for name in fields
        }

    prior, m_probs, u_probs = (
        0.5,
        dict.fromkeys(fields, 0.9),
        dict.fromkeys(fields, 0.1),
    )
    for _ in range(25 if pairs else 0):
        odds = [
            prior
            * likelihood(pair, m_probs)
            / ((1 - prior) * likelihood(pair, u_probs))
            for pair in pairs
        ]
        weights = [value / (1 + value) for value in odds]
        prior, m_probs, u_probs = (
            clamp(sum(weights) / len(pairs)),
            estimate_agreement_probs(weights),
            estimate_agreement_probs([1 - w for w in weights]),
        )

    agree_counts = {name: sum(pair[name] for pair in pairs) for name in fields}
    expected = [
        (name, len(pairs), agree_counts[name], m_probs[name], u_probs[name], prior)
        for name in fields
    ]
    rows = collect_sorted_rows(models.learn_match_weights(spark, any_data_dir))
    assert [row[:3] for row in rows] == [row[:3] for row in expected if pairs]
    assert [row[3:] for row in rows] == [
        pytest.approx(row[3:], rel=1e-8) for row in expected if pairs
    ]


def test_country_imputer_is_accurate_on_holdout(spark, medium_dir, tmp_path):
    predictions_df = country_imputer.train_and_test(
        read_table(spark, medium_dir, "typed_records"), LAST_WEEK, str(tmp_path)
    )
    correct = [
        actual == predicted
        for _, actual, predicted, _ in collect_sorted_rows(predictions_df)
        if actual
    ]
    metrics = Store(spark, str(tmp_path)).read_document("quality")
    assert metrics == {"tested": len(correct), "accuracy": sum(correct) / len(correct)}
    assert sum(correct) / len(correct) >= 0.95


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_country_imputer_predicts_known_label_for_every_non_training_record(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    records = collect_sorted_rows(
        read_table(spark, data_dir, "typed_records"),
        "seq",
        "fetched_at",
        "address.country",
    )
    training_labels = {
        seq: country
        for seq, fetched_at, country in records
        if country and fetched_at < LAST_WEEK
    }
    rows = collect_sorted_rows(models.impute_country(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (seq, country) for seq, _, country in records if seq not in training_labels
    ]
    assert all(
        predicted in training_labels.values() and 0 <= confidence <= 1
        for *_, predicted, confidence in rows
    )


def test_country_imputer_predicts_null_without_training_labels(spark, tmp_path):
    typed_df = make_typed_df(
        spark,
        [
            make_person(
                address=place(country="", latitude=float("nan"), longitude=1e300)
            )
        ],
    )
    assert collect_sorted_rows(
        country_imputer.train_and_test(typed_df, LAST_WEEK, str(tmp_path))
    ) == [(0, "", None, 0.0)]


def assert_fit_is_optimal(segments_df, model_path: str) -> None:
    """Fit the propensity model and assert a near-zero gradient, which marks the unique minimum of the strictly convex loss."""
    model_store = propensity.fit(segments_df, model_path)
    effects = dict(collect_sorted_rows(model_store.read("effects")))
    gradient = effects | {"intercept": 0.0}
    total_count = 0
    for country, band, person_count, user_count, probability in collect_sorted_rows(
        propensity.predict(segments_df, model_store)
    ):
        terms = ("intercept", f"country={country}", f"age_group={band}")
        assert probability == pytest.approx(
            1 / (1 + math.exp(-sum(effects[term] for term in terms)))
        )
        total_count += person_count
        for term in terms:
            gradient[term] += person_count * probability - user_count
    assert max(map(abs, gradient.values())) < 1e-7 + 1e-12 * total_count


def test_propensity_fit_minimizes_regularized_loss(spark, medium_dir, tmp_path):
    assert_fit_is_optimal(
        propensity.count_segments(
            read_table(spark, medium_dir, "persons"), REPORT_CONFIG
        ),
        str(tmp_path),
    )


def test_propensity_fit_handles_large_and_single_class_segments(spark, tmp_path):
    large_segments = [
        ("A", "x", 10**9, 10**9),
        ("B", "y", 10**9, 5),
        ("B", "x", 10**6, 10**5),
    ]
    rows = [*large_segments, ("A", "y", 3, 0), ("C", "z", 1, 1)]
    assert_fit_is_optimal(make_df(spark, rows, SEGMENTS_SCHEMA), str(tmp_path))


@pytest.mark.parametrize("bands", [30, 2_000])
def test_propensity_fit_is_optimal_at_low_and_high_cardinality(spark, tmp_path, bands):
    rng = Random(bands)
    sizes = {
        (f"C{rng.randrange(40)}", f"B{n % bands}"): int(rng.paretovariate(0.7))
        for n in range(5 * bands)
    }
    rows = [
        (*segment, person_count, rng.randint(0, person_count))
        for segment, person_count in sizes.items()
    ]
    assert_fit_is_optimal(make_df(spark, rows, SEGMENTS_SCHEMA), str(tmp_path))


def test_unconverged_propensity_fit_is_not_saved(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(two_way_logit, "_MAX_STEPS", 1)
    with pytest.raises(ArithmeticError):
        propensity.fit(
            make_df(spark, [("A", "x", 40, 30), ("B", "y", 90, 5)], SEGMENTS_SCHEMA),
            str(tmp_path),
        )
    assert "effects" not in Store(spark, str(tmp_path))


@pytest.mark.parametrize("label", [0, 1])
def test_propensity_equals_label_when_labels_are_constant(spark, tmp_path, label):
    segments_df = make_df(
        spark, [("A", "x", 2, 2 * label), ("B", "y", 1, label)], SEGMENTS_SCHEMA
    )
    model_store = propensity.fit(segments_df, str(tmp_path))
    assert (
        collect_sorted_rows(propensity.predict(segments_df, model_store), "probability")
        == [(label,)] * 2
    )


def test_propensity_covers_observed_segments(spark, any_data_dir):
    sql = f"""
        SELECT country, age_group, count(*) AS people, count(*) FILTER ({shared_sql.IS_USER}) AS users FROM persons
        WHERE (country || age_group || email_provider) IS NOT NULL GROUP BY ALL ORDER BY ALL
    """
    rows = collect_sorted_rows(models.provider_propensity(spark, any_data_dir))
    assert [row[:4] for row in rows] == [
        tuple(row.values()) for row in run_duckdb_query(sql, any_data_dir).to_pylist()
    ]
    assert sum(row[2] * row[4] for row in rows) == pytest.approx(
        sum(row[3] for row in rows)
    )


def test_detects_injected_anomalies_without_false_positives(spark):
    rng = Random(9)

    def make_record(latitude=None, **overrides):
        person_id = rng.randrange(10**9)
        city_index = rng.randrange(5)
        point = {
            "latitude": latitude or 10 * city_index + rng.gauss(0, 0.05),
            "longitude": rng.gauss(0, 0.05),
        }
        fields = {
            "lastname": f"Name{person_id}",
            "email": f"{person_id}@mail.example",
            "phone": str(person_id),
            "birthday": f"{rng.randrange(1945, 2005)}-{rng.randrange(1, 13)}-{rng.randrange(1, 29)}",
            "address": place(city=f"Town{city_index}", **point),
        }
        return make_person(**fields | overrides)

    anomalies_by_reason = {
        "test_person": [make_record()] * 30,
        "placeholder_email": [
            make_record(email="none@mail.example") for _ in range(300)
        ],
        "placeholder_phone": [make_record(phone="000 0000") for _ in range(30)],
        "default_birthday": [make_record(birthday="1970-01-01") for _ in range(30)],
        "far_from_city": [make_record(latitude=-60.0)],
        "off_the_map": [
            make_record(latitude=999.0),
            make_record(latitude=float("nan")),
        ],
        "implausible_age": [make_record(birthday="1582-10-10")],
        "born_after_fetch": [make_record(birthday="2026-01-01")],
        "overlong_name": [make_record(lastname="x" * 500)],
    }
    anomalies = [
        (reason, record)
        for reason, records in anomalies_by_reason.items()
        for record in records
    ]
    records = (
        [record for _, record in anomalies]
        + [make_record() for _ in range(600)]
        + [make_record(999.0, email="invalid")]
    )
    detected = collect_sorted_rows(
        plausibility.find_anomalous_records(make_typed_df(spark, records))
    )
    assert [row[:2] for row in detected] == [
        (seq, reason) for seq, (reason, _) in enumerate(anomalies)
    ]
    assert all(score > 1 for *_, score in detected)


def test_anomalous_records_have_no_duplicates(spark, any_data_dir):
    seqs = [
        seq
        for (seq,) in collect_sorted_rows(
            models.unusual_records(spark, any_data_dir), "seq"
        )
    ]
    assert (
        len(seqs)
        == len(set(seqs))
        <= 0.6 * read_table(spark, any_data_dir, "typed_records").count()
    )
