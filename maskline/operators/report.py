"""The usage report, which answers four questions about the users of one email provider:

1. What percentage of all people are users who live in a given country?
2. Which countries have the most users, ties included?
3. How many users are seniors?
4. How are the users distributed across age bands?
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskline.functions.ages import band_start, two_character_start
from maskline.functions.counts import percentage, total
from maskline.operators.packed_lists import packed
from maskline.operators.ranking import top_n_with_ties
from maskline.operators.reshaping import row_count

REPORT_COLUMNS = (
    "total_users",
    "germany_gmail_percentage",
    "top_three_countries",
    "over_60_gmail_count",
    "age_distribution",
)


@dataclass(frozen=True)
class Questions:
    """Parameters of the usage report. Output column names do not depend on these settings.

    By default an age band's lower bound is parsed from two characters, which excludes people aged 100 and over.
    `count_centenarians` parses the whole number instead.
    """

    provider: str = "gmail.com"
    country: str = "Germany"
    senior_age: int = 60
    top_rank: int = 3
    count_centenarians: bool = False

    def is_user(self) -> Column:
        """Return whether a person uses the configured provider, or null if their provider is unknown."""
        return F.col("email_provider") == self.provider

    def is_local(self) -> Column:
        return F.col("country") == self.country

    def is_senior(self) -> Column:
        parse_lower_bound = (
            band_start if self.count_centenarians else two_character_start
        )
        return parse_lower_bound(F.col("age_group")) >= self.senior_age


def build_usage_segments(
    persons: DataFrame, config: Questions, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the report's input columns: `is_user`, plus `country` and `age_group` (null for non-users)."""
    is_user = F.coalesce(config.is_user(), F.lit(False))
    dimensions = (
        F.when(is_user, F.col(name)).alias(name) for name in ("country", "age_group")
    )
    return persons.select(*keep_cols, is_user.alias("is_user"), *dimensions)


def compute_report_from_counts(
    segments: DataFrame, config: Questions, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the report per `group_cols` group from `build_usage_segments` rows weighted by the `people` column.

    The result contains the counts `total_users`, `user_count`, `local_users` and `senior_users`, and the sorted
    arrays `top_countries` and `age_bands`.
    """
    keys = [*group_cols, "is_user"]
    subtotals = segments.groupingSets(
        [[*keys, "country"], [*keys, "age_group"]], *keys, "country", "age_group"
    ).agg(
        (F.grouping("country") == 1).alias("is_band"),
        total("people").alias("user_count"),
        total("people", config.is_local()).alias("local_users"),
    )
    is_band = F.col("is_band")
    is_user = F.col("is_user")
    # Age band rows have a null sort key, so they all tie at rank 1. They cover every person and supply the totals.
    country_user_count = F.when(~is_band & is_user, F.col("user_count"))
    subtotals = top_n_with_ties(
        subtotals,
        [*group_cols, "is_band"],
        [country_user_count.desc()],
        config.top_rank,
        "country_rank",
    )

    def collect_sorted(item_col: str, *fields: str) -> Column:
        return F.sort_array(
            F.collect_list(
                F.when(is_user & F.col(item_col).isNotNull(), F.struct(*fields))
            )
        )

    return subtotals.groupBy(*group_cols).agg(
        total("user_count", is_band).alias("total_users"),
        total("user_count", is_band & is_user).alias("user_count"),
        total("local_users", is_band & is_user).alias("local_users"),
        total("user_count", is_user & config.is_senior()).alias("senior_users"),
        collect_sorted("country", "country_rank", "country", "user_count").alias(
            "top_countries"
        ),
        collect_sorted("age_group", "age_group", "user_count").alias("age_bands"),
    )


def compute_report(persons: DataFrame, config: Questions) -> DataFrame:
    """Compute the single-row report for a persons table in one scan of three columns."""
    return compute_report_from_counts(
        build_usage_segments(persons, config).withColumn("people", F.lit(1)), config
    )


def summary(report: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Flatten the report into `REPORT_COLUMNS`, serializing each list as a single-line string."""
    values = (
        F.col("total_users"),
        percentage(F.col("local_users"), F.col("total_users")),
        packed(F.col("top_countries"), "country", "user_count"),
        F.col("senior_users"),
        packed(F.col("age_bands"), "age_group", "user_count"),
    )
    return report.select(
        *keep_cols, *(value.alias(name) for name, value in zip(REPORT_COLUMNS, values))
    )


def explode_report_list(report: DataFrame, list_col: str) -> DataFrame:
    """Explode `top_countries` or `age_bands` into rows with a one-based `list_position`."""
    entries = report.select(F.posexplode(list_col).alias("index", "entry"))
    return entries.select(
        (F.col("index") + 1).cast("long").alias("list_position"), "entry.*"
    )


def summarize_by_provider(persons: DataFrame, config: Questions) -> DataFrame:
    """Return the report summary and `user_count` for each provider in the table."""
    users = persons.filter(F.col("email_provider").isNotNull()).withColumns(
        {"is_user": F.lit(True), "people": F.lit(1)}
    )
    report = compute_report_from_counts(users, config, ["email_provider"])
    return summary(
        report.withColumn("total_users", row_count(persons)),
        ["email_provider", "user_count"],
    )
