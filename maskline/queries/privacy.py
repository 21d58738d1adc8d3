"""Masking audits and privacy-preserving data releases."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from maskline.operators.masking import Policy, Rule, apply_policy
from maskline.privacy import anonymity, audits, map_cells, noise
from maskline.queries.defaults import REPORT_CONFIG, YEAR, secret
from maskline.sources.scratch import allocate_scratch_folder
from maskline.sources.tables import read_records, read_table

JOINABLE_MASKING_RULES = {
    "firstname": Rule("suppress"),
    "lastname": Rule("suppress"),
    "email_token": Rule("email_token", "email"),
    "phone_token": Rule("phone_token", "phone"),
    "age_group": Rule("age_band", "birthday", 5),
    "zip_area": Rule("prefix", "address.zipcode", 2),
    "country": Rule("keep", "address.country"),
}


def mask_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in the persons table that violate a masking rule or may leak PII."""
    return audits.find_masking_violations(read_table(spark, data_dir, "persons"))


def group_size_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size distribution of equivalence classes (masked rows with the same quasi-identifiers)."""
    return audits.compute_group_size_distribution(
        read_table(spark, data_dir, "persons")
    )


def provider_diversity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much a person's city, country and age band disclose about their email provider."""
    return audits.compute_provider_diversity(read_table(spark, data_dir, "persons"))


def relink_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure re-identification risk by counting the stored rows an attacker could link to each known typed record."""
    typed_df, persons_df = (
        read_table(spark, data_dir, name) for name in ("typed_records", "persons")
    )
    return audits.count_reidentification_candidates(typed_df, persons_df, YEAR)


def k_anonymous_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a k-anonymous release of the persons table with k = 5."""
    return anonymity.publish_release(
        read_table(spark, data_dir, "persons"),
        allocate_scratch_folder(spark, "release"),
    )


def generalization_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 27 generalization policies and select the most granular one that leaves few people in small groups."""
    return anonymity.compare_policies(
        read_table(spark, data_dir, "persons"), REPORT_CONFIG
    )


def location_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the coordinates into spatial cells that each contain at least 50 typed records."""
    points_df = read_table(spark, data_dir, "typed_records").select(
        "address.latitude", "address.longitude"
    )
    return map_cells.partition_map(points_df)


def mask_with_policy(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, Rule] = JOINABLE_MASKING_RULES,
) -> DataFrame:
    """Mask the typed records. The default rules produce joinable tokens, five-year age bands and postal prefixes."""
    return apply_policy(
        read_records(spark, data_dir, "typed_records"),
        Policy(rules, YEAR, secret(spark)),
        ["seq"],
    )


def noisy_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the provider's users per country and age band, adding noise to hide any individual's contribution."""
    return noise.noisy_user_counts(
        read_table(spark, data_dir, "persons"), REPORT_CONFIG, secret(spark)
    )
