"""Audit the masked table for PII leaks and re-identification risk."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maskline.functions.ages import is_decade_label
from maskline.operators.masking import masked_email, extract_typed_attributes
from maskline.operators.reshaping import unpivot_fields, row_count
from maskline.operators.skew import salted_lookup_join
from maskline.schemas import ATTRIBUTES, MASK, SUPPRESSED_COLUMNS
from maskline.sources.scratch import stash


def find_masking_violations(persons: DataFrame) -> DataFrame:
    """Return the `id`, `field` and `problem` of each masking rule violation. The offending value is never included."""
    email_is_masked = F.coalesce(
        F.col("email") == masked_email(F.col("email_provider")), F.lit(False)
    )
    checks = {
        **{
            name: F.when(~F.col(name).eqNullSafe(MASK), "not_masked")
            for name in SUPPRESSED_COLUMNS
        },
        "email": F.when(~email_is_masked, "not_masked"),
        "age_group": F.when(~is_decade_label(F.col("age_group")), "bad_label"),
        **{
            name: F.when(F.col(name).rlike("[@0-9]"), "free_text")
            for name in ("city", "country")
        },
        "email_provider": F.when(
            F.col("email_provider").rlike(r"[ ,\t\r\n]"), "free_text"
        ),
    }
    return unpivot_fields(persons, checks, ["id"], value="problem").dropna(
        subset=["problem"]
    )


def compute_group_size_distribution(persons: DataFrame) -> DataFrame:
    """Count the equivalence classes of each size, with the cumulative share of rows in classes up to that size."""
    groups = persons.groupBy(*ATTRIBUTES).agg(F.count("*").alias("group_size"))
    histogram = groups.groupBy("group_size").agg(
        F.count("*").alias("group_count"), F.sum("group_size").alias("row_count")
    )
    # The unpartitioned windows stay small: one row per distinct size, which is at most sqrt(2n) for n input rows.
    cumulative_rows = F.sum("row_count").over(Window.orderBy("group_size"))
    return histogram.withColumn(
        "cumulative_share",
        cumulative_rows / F.sum("row_count").over(Window.partitionBy()),
    )


def compute_provider_diversity(persons: DataFrame) -> DataFrame:
    """Measure email provider disclosure (l-diversity and t-closeness) for each city, country and age band.

    `distance` is the total variation distance between the group's provider distribution and the whole table's.
    """
    group_cols = ["city", "country", "age_group"]
    with_provider = persons.filter(F.col("email_provider").isNotNull())
    counts = stash(with_provider.groupBy(*ATTRIBUTES).count())
    group_totals = counts.groupBy(*group_cols).agg(F.sum("count").alias("row_count"))
    provider_totals = counts.groupBy("email_provider").agg(
        F.sum("count").alias("provider_rows")
    )
    with_provider_totals = salted_lookup_join(
        counts, provider_totals, ["email_provider"], spread_by=group_cols
    )
    counts = salted_lookup_join(
        with_provider_totals,
        group_totals,
        group_cols,
        spread_by=["email_provider"],
        like=counts,
    )

    share = F.col("count") / F.col("row_count")
    # Both distributions sum to 1, so the positive differences alone add up to half the L1 distance. Providers
    # absent from a group have no positive difference and need no rows.
    counts = counts.withColumn(
        "excess",
        F.greatest(
            share - F.col("provider_rows") / row_count(with_provider), F.lit(0.0)
        ),
    )
    return counts.groupBy(*group_cols, "row_count").agg(
        F.count("*").alias("provider_count"),
        F.max(share).alias("top_share"),
        F.sum("excess").alias("distance"),
    )


def count_reidentification_candidates(
    external_records: DataFrame, persons: DataFrame, year: int
) -> DataFrame:
    """Simulate a linkage attack by counting the stored rows that match each typed record in an external dataset.

    `sole_id` is set when exactly one row matches. Records without a valid email and birthday are excluded.
    """
    targets = stash(extract_typed_attributes(external_records, year, ["seq"])).dropna(
        subset=["age_group", "email_provider"]
    )
    keys_without_city = [name for name in ATTRIBUTES if name != "city"]
    exact_counts = persons.groupBy(*ATTRIBUTES).agg(
        F.count("*").alias("candidates"), F.min("id").alias("id")
    )
    counts_without_city = persons.groupBy(*keys_without_city).agg(
        F.count("*").alias("candidates_without_city")
    )
    matched = salted_lookup_join(
        targets, counts_without_city, keys_without_city, spread_by=["seq"]
    )
    return salted_lookup_join(
        matched, exact_counts, ATTRIBUTES, spread_by=["seq"], like=targets
    ).select(
        "seq",
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("candidates", "candidates_without_city")
        ),
        F.when(F.col("candidates") == 1, F.col("id")).alias("sole_id"),
    )
