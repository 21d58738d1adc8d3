"""Individual report and profile metrics, computed directly from the persons table. No output is written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskline.functions.counts import percentage, remaining_percentage
from maskline.operators import packed_lists, profiling, ranking, report, segments
from maskline.queries.defaults import REPORT_CONFIG
from maskline.schemas import ATTRIBUTES
from maskline.sources.tables import read_table


def report_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each person's id and the three columns used by the report."""
    return _read_persons(spark, data_dir).select(
        "id", "country", "age_group", "email_provider"
    )


def provider_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the persons table to users of the configured email provider."""
    return (
        _read_persons(spark, data_dir)
        .filter(REPORT_CONFIG.is_user())
        .select("id", "country", "age_group")
    )


def people_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's id with the table's total row count."""
    return segments.build_base_rows(
        _read_persons(spark, data_dir), REPORT_CONFIG
    ).select("id", "total_users")


def band_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct age band with its lower bound as parsed by the report and its actual lower bound."""
    base_df = segments.build_base_rows(_read_persons(spark, data_dir), REPORT_CONFIG)
    return base_df.select("age_group", "age_start", "band_start").distinct()


def table_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the persons table."""
    return _read_persons(spark, data_dir).agg(F.count("*").alias("total_records"))


def attribute_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of cities, countries, age bands and providers."""
    return profiling.distinct_counts(_read_persons(spark, data_dir), ATTRIBUTES)


def people_per_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people per age band, sorted by descending count."""
    counts_df = profiling.value_counts(
        _read_persons(spark, data_dir), ["age_group"]
    ).dropna()
    return counts_df.select("item", "item_count").orderBy(F.desc("item_count"), "item")


def commonest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent countries and the five most frequent providers."""
    return profiling.get_top_values(
        profiling.value_counts(
            _read_persons(spark, data_dir), ["country", "email_provider"]
        )
    )


def profile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full profile of the persons table in long format."""
    return profiling.profile(_read_persons(spark, data_dir))


def local_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the provider's users in the configured country."""
    local_users_df = _read_persons(spark, data_dir).filter(
        REPORT_CONFIG.is_user() & REPORT_CONFIG.is_local()
    )
    return local_users_df.agg(F.count("*").alias("germany_gmail_users"))


def local_user_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of all people who are provider users in the configured country, and its complement."""
    local_user_pct = percentage(
        F.count_if(REPORT_CONFIG.is_user() & REPORT_CONFIG.is_local()), F.count("*")
    )
    remaining_pct = remaining_percentage(local_user_pct)
    return _read_persons(spark, data_dir).agg(
        local_user_pct.alias("percentage"), remaining_pct.alias("remaining_percentage")
    )


def senior_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the provider's users that the report classifies as seniors."""
    seniors_df = _read_persons(spark, data_dir).filter(
        REPORT_CONFIG.is_user() & REPORT_CONFIG.is_senior()
    )
    return seniors_df.agg(F.count("*").alias("over_60_gmail_count"))


def users_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the provider's users per country."""
    return segments.count_users_by(
        _read_persons(spark, data_dir), REPORT_CONFIG, ["country"]
    )


def users_per_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the provider's users per age band."""
    return segments.count_users_by(
        _read_persons(spark, data_dir), REPORT_CONFIG, ["age_group"]
    )


def ranked_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by the provider's user count."""
    return ranking.rank_groups(
        users_per_country(spark, data_dir), "user_count", "country_rank"
    )


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three countries by the provider's user count, including ties."""
    country_counts_df = users_per_country(spark, data_dir)
    return ranking.top_n_with_ties(
        country_counts_df,
        [],
        [F.desc("user_count")],
        REPORT_CONFIG.top_rank,
        "country_rank",
    )


def numbered_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top countries in report order, numbered from 1 and excluding null countries."""
    return report.explode_report_list(
        report.compute_report(_read_persons(spark, data_dir), REPORT_CONFIG),
        "top_countries",
    )


def packed_bands_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each provider's user counts per age band as a delimited string."""
    return packed_lists.pack_counts(
        _read_persons(spark, data_dir), ["email_provider"], "age_group"
    )


def report_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage report as a single summary row."""
    return report.summary(
        report.compute_report(_read_persons(spark, data_dir), REPORT_CONFIG)
    )


def _read_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "persons")
