"""Detailed breakdowns of the metrics in the usage report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maskline.functions.ages import band_start, two_character_start
from maskline.functions.counts import percentage, remaining_percentage, total
from maskline.operators.ranking import rank_groups, top_n_with_ties
from maskline.operators.report import Questions
from maskline.operators.reshaping import row_count


def build_base_rows(persons: DataFrame, config: Questions) -> DataFrame:
    """Return each person with the total row count, provider flag, and two-character and full age band lower bounds."""
    return persons.select(
        "id",
        row_count(persons).alias("total_users"),
        config.is_user().alias("is_gmail"),
        "country",
        "age_group",
        two_character_start(F.col("age_group")).alias("age_start"),
        band_start(F.col("age_group")).alias("band_start"),
    )


def count_users_by(
    persons: DataFrame, config: Questions, group_cols: Sequence[str]
) -> DataFrame:
    """Return the provider's `user_count` grouped by `group_cols`. The provider filter is pushed down to the scan."""
    return (
        persons.filter(config.is_user())
        .groupBy(*group_cols)
        .agg(F.count("*").alias("user_count"))
    )


def rank_countries_by_users(persons: DataFrame, config: Questions) -> DataFrame:
    """Rank all countries that have users by user count, and add the provider's share in each."""
    countries = _count_users_and_persons(persons, config, "country")
    countries = countries.withColumn(
        "provider_share", F.col("user_count") / F.col("person_count")
    )
    return rank_groups(countries, "user_count", "country_rank")


def age_distribution(persons: DataFrame, config: Questions) -> DataFrame:
    """Return the user share of each age band that has users, numbered in the report's lexicographic order."""
    bands = _count_users_and_persons(
        persons.filter(F.col("age_group").isNotNull()), config, "age_group"
    )
    # Unpartitioned windows are safe here: one row per band, and four-digit birth years allow about 1,000 bands.
    return bands.withColumns(
        {
            "user_share": F.col("user_count")
            / F.sum("user_count").over(Window.partitionBy()),
            "list_position": F.row_number()
            .over(Window.orderBy("age_group"))
            .cast("long"),
        }
    )


def get_top_countries_by_provider(persons: DataFrame, max_rank: int) -> DataFrame:
    """Return each provider's top countries, including ties. A null country is ranked but omitted from the output."""
    counts = persons.filter(F.col("email_provider").isNotNull()).groupBy(
        "email_provider", "country"
    )
    counts = counts.agg(F.count("*").alias("user_count"))
    top_countries = top_n_with_ties(
        counts, ["email_provider"], [F.desc("user_count")], max_rank, "country_rank"
    )
    position = F.row_number().over(
        Window.partitionBy("email_provider").orderBy("country_rank", "country")
    )
    return top_countries.filter(F.col("country").isNotNull()).withColumn(
        "list_position", position.cast("long")
    )


def compute_segment_shares(persons: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each `group_cols` segment's percentage of all people, and the remaining percentage."""
    segments = persons.groupBy(*group_cols).agg(F.count("*").alias("user_count"))
    segments = segments.withColumn(
        "percentage", percentage(F.col("user_count"), row_count(persons))
    )
    return segments.withColumn(
        "remaining_percentage", remaining_percentage(F.col("percentage"))
    )


def count_seniors_by_country(persons: DataFrame, config: Questions) -> DataFrame:
    """Count the provider's seniors per country: reported (two-character age parsing), actual, and missed."""
    age_group = F.col("age_group")
    is_reported_senior = two_character_start(age_group) >= config.senior_age
    is_actual_senior = band_start(age_group) >= config.senior_age
    by_country = count_users_by(persons, config, ["country", "age_group"]).groupBy(
        "country"
    )
    return by_country.agg(
        total("user_count").alias("user_count"),
        total("user_count", is_reported_senior).alias("reported_seniors"),
        total("user_count", is_actual_senior).alias("true_seniors"),
        total("user_count", is_actual_senior & ~is_reported_senior).alias(
            "missed_seniors"
        ),
    )


def cube(persons: DataFrame, config: Questions) -> DataFrame:
    """Count people and users for every grouping set of country, age band and provider.

    `rolled_up` is the grouping ID bitmask: 4 for country, 2 for age band and 1 for provider. Subtotals are derived
    from the finest-grain counts, so the table is aggregated once rather than eight times.
    """
    dimensions = ["country", "age_group", "email_provider"]
    base_counts = persons.groupBy(*dimensions).agg(
        F.count("*").alias("people"), F.count_if(config.is_user()).alias("users")
    )
    cube_counts = base_counts.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("people").alias("person_count"),
        F.sum("users").alias("gmail_count"),
    )
    return cube_counts.select("rolled_up", *dimensions, "person_count", "gmail_count")


def _count_users_and_persons(
    persons: DataFrame, config: Questions, group_col: str
) -> DataFrame:
    counts = persons.groupBy(group_col).agg(
        F.count_if(config.is_user()).alias("user_count"),
        F.count("*").alias("person_count"),
    )
    return counts.filter(F.col("user_count") > 0)
