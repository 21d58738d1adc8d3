"""Data quality checks for the source API and the records it returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskline.quality import fetches, records
from maskline.queries.defaults import read_decoded_records
from maskline.sources.tables import read_records, read_table


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile requested, delivered, usable and unique record counts per fetch run, and report the shortfall."""
    responses_df = read_records(spark, data_dir, "api_responses")
    return fetches.reconcile_runs(
        read_table(spark, data_dir, "fetch_runs"), responses_df
    )


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the source API's attempts, retries, failures and latency by hour."""
    return fetches.compute_hourly_health(read_table(spark, data_dir, "api_responses"))


def rule_failure_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON records that fail each combination of validation and cleaning rules."""
    return records.count_failure_combinations(read_decoded_records(spark, data_dir))


def schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every key in the JSON records, with its types and the dates each was first and last seen."""
    return records.profile_json_schema(read_records(spark, data_dir, "raw_records"))


def value_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of incoming birthdays, phone numbers and postal codes."""
    fields = {
        "birthday": F.col("birthday"),
        "phone": F.col("phone"),
        "zipcode": F.col("address.zipcode"),
    }
    return records.profile_value_formats(
        read_table(spark, data_dir, "typed_records"), fields
    )


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how cleaning changes each field of the JSON records."""
    return records.measure_cleaning_impact(read_decoded_records(spark, data_dir))


def repeat_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group records into cohorts by first-seen date to measure how many days the source keeps resending them."""
    return records.compute_duplicate_cohorts(read_decoded_records(spark, data_dir))


def reject_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to five rejected records per day and reason for manual review, with sampling weights."""
    return records.sample_rejected_records(read_decoded_records(spark, data_dir))
