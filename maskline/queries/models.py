"""Model training and inference queries."""

from pyspark.sql import DataFrame, SparkSession

from maskline.models import (
    country_imputer,
    duplicate_matcher,
    match_weights,
    plausibility,
    propensity,
)
from maskline.queries.defaults import HOLDOUT_START, LAST_WEEK, REPORT_CONFIG
from maskline.sources.scratch import allocate_scratch_folder
from maskline.sources.tables import read_records, read_table


def learn_duplicate_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a duplicate classifier on the earlier labelled record pairs and score the later holdout pairs."""
    reviews_df, typed_df = (
        read_table(spark, data_dir, name) for name in ("pair_reviews", "typed_records")
    )
    scored_df = duplicate_matcher.train_and_test(
        reviews_df, typed_df, HOLDOUT_START, allocate_scratch_folder(spark, "matcher")
    )
    return scored_df.select("review_id", "seq_a", "seq_b", "match_score", "is_match")


def learn_match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-field record linkage weights from unlabelled agreement patterns."""
    patterns_df = match_weights.count_agreement_patterns(
        read_table(spark, data_dir, "typed_records")
    )
    return match_weights.fit_match_weights(patterns_df)


def impute_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing countries, and predict the country of the last week's records as a holdout test."""
    typed_df = read_records(spark, data_dir, "typed_records")
    return country_imputer.train_and_test(
        typed_df, LAST_WEEK, allocate_scratch_folder(spark, "country-model")
    )


def provider_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of using the provider for each country and age band."""
    segments_df = propensity.count_segments(
        read_table(spark, data_dir, "persons"), REPORT_CONFIG
    )
    return propensity.predict(
        segments_df,
        propensity.fit(segments_df, allocate_scratch_folder(spark, "propensity")),
    )


def unusual_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid typed records with an anomaly score above 1, along with the reasons they were flagged."""
    return plausibility.find_anomalous_records(
        read_records(spark, data_dir, "typed_records")
    )
