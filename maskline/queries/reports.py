"""Queries for the usage report, its supporting tables and profiles of the persons table."""

from pyspark.sql import DataFrame, SparkSession

from maskline.operators import profiling, report, segments
from maskline.operators.decoding import decode_typed
from maskline.operators.screening import validate_and_mask
from maskline.operators.validation import is_valid
from maskline.plans import reporting
from maskline.queries.defaults import REPORT_CONFIG, YEAR
from maskline.schemas import ATTRIBUTES
from maskline.sources.scratch import allocate_scratch_folder
from maskline.sources.tables import read_records, read_table, table_path


def usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four provider usage metrics from the persons table and save them under the run timestamp."""
    report_store = reporting.run_report(
        spark,
        table_path(data_dir, "persons"),
        allocate_scratch_folder(spark, "reports"),
        REPORT_CONFIG,
    )
    return report_store.read("summary").select(*report.REPORT_COLUMNS)


def report_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report metrics for every email provider."""
    summaries_df = report.summarize_by_provider(
        read_table(spark, data_dir, "persons"), REPORT_CONFIG
    )
    return summaries_df.withColumnsRenamed(
        {
            "germany_gmail_percentage": "germany_percentage",
            "over_60_gmail_count": "over_60_count",
        }
    )


def daily_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and save the daily report for every date on which JSON records were fetched."""
    raw_df = read_records(spark, data_dir, "raw_records")
    return reporting.backfill_daily_reports(
        raw_df, allocate_scratch_folder(spark, "daily-reports"), YEAR, REPORT_CONFIG
    )


def report_base_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person with the total row count, the provider flag and the lower bound of their age band."""
    return segments.build_base_rows(
        read_table(spark, data_dir, "persons"), REPORT_CONFIG
    )


def provider_country_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by the provider's user count, including the provider's share in each."""
    return segments.rank_countries_by_users(
        read_table(spark, data_dir, "persons"), REPORT_CONFIG
    )


def country_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's top countries with their list positions, including ties."""
    return segments.get_top_countries_by_provider(
        read_table(spark, data_dir, "persons"), REPORT_CONFIG.top_rank
    )


def provider_age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the provider's users and all people per age band, in report order."""
    return segments.age_distribution(
        read_table(spark, data_dir, "persons"), REPORT_CONFIG
    )


def segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of all people in each (country, provider) segment, and its complement."""
    return segments.compute_segment_shares(
        read_table(spark, data_dir, "persons"), ["country", "email_provider"]
    )


def senior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the provider's senior users per country, and how many the report's age band parsing misses."""
    return segments.count_seniors_by_country(
        read_table(spark, data_dir, "persons"), REPORT_CONFIG
    )


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people and users for every combination of country, age band and provider, with subtotals."""
    return segments.cube(read_table(spark, data_dir, "persons"), REPORT_CONFIG)


def profile_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the persons table's profile as a single JSON document and return it in long format."""
    return reporting.save_profile(
        read_table(spark, data_dir, "persons"),
        allocate_scratch_folder(spark, "profile"),
    )


def profile_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's row count, with distinct counts and top values for city, age band and provider."""
    persons_df = read_table(spark, data_dir, "persons")
    profiles_df = profiling.profile_by(
        persons_df, "country", ["city", "age_group", "email_provider"]
    )
    columns = (
        "country",
        "field",
        "list_position",
        "item",
        "item_count",
        "distinct_values",
    )
    return profiles_df.select(*columns, profiles_df["group_rows"].alias("country_rows"))


def refresh_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each attribute's distribution drift between the stored table and a fresh load of the typed records."""
    validated_df = validate_and_mask(
        decode_typed(read_records(spark, data_dir, "typed_records")), YEAR, []
    )
    incoming_df = (
        validated_df.filter(is_valid()).select("identity", *ATTRIBUTES).distinct()
    )
    return profiling.compute_drift(read_table(spark, data_dir, "persons"), incoming_df)
