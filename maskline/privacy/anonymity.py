"""K-anonymous releases, in which every row shares its quasi-identifiers with at least k - 1 others."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maskline.functions.ages import band_start
from maskline.functions.counts import total
from maskline.operators.ranking import top_n_per_group
from maskline.operators.report import Questions
from maskline.operators.skew import salted_lookup_join
from maskline.schemas import ATTRIBUTES, MASK
from maskline.session import run_concurrently
from maskline.sources.scratch import stash, materialize_as_parquet
from maskline.sources.store import Store

logger = logging.getLogger(__name__)

MIN_GROUP_SIZE = 5

# Release level n suppresses the first n of these columns.
SUPPRESSION_ORDER = ("city", "email_provider", "age_group", "country")


def assign_release_levels(
    persons: DataFrame, min_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Assign each row a `release_level` and mask the columns that level suppresses.

    A row gets the lowest level at which its group has at least `min_size` unreleased rows, or null if there is none.
    """
    rows = persons.select("id", *ATTRIBUTES)
    groups = rows.groupBy(*ATTRIBUTES).agg(F.count("*").alias("size"))
    unreleased_by_level = [
        materialize_as_parquet(groups.filter(F.col("size") < min_size))
    ]
    for level in range(1, len(SUPPRESSION_ORDER) + 1):
        # Any `min_size` groups together reach the threshold, so cap each window partition at that many.
        capped = top_n_per_group(
            unreleased_by_level[-1],
            SUPPRESSION_ORDER[level:],
            ["size"],
            min_size,
            "_position",
        )
        merged_sizes = capped.withColumn(
            "alike", F.sum("size").over(Window.partitionBy(*SUPPRESSION_ORDER[level:]))
        )
        unreleased_by_level.append(
            stash(
                merged_sizes.filter(F.col("alike") < min_size).select(*groups.columns)
            )
        )
    # A group's release level is the number of levels at which it failed to reach `min_size`.
    failed_level_counts = (
        reduce(DataFrame.union, unreleased_by_level).groupBy(*ATTRIBUTES).count()
    )
    level = F.coalesce("count", F.lit(0)).cast("int")
    return salted_lookup_join(
        rows, failed_level_counts, ATTRIBUTES, spread_by=["id"]
    ).select(
        "id",
        F.when(level <= len(SUPPRESSION_ORDER), level).alias("release_level"),
        *(
            F.when(level > SUPPRESSION_ORDER.index(name), MASK)
            .otherwise(F.col(name))
            .alias(name)
            for name in ATTRIBUTES
        ),
    )


def publish_release(
    persons: DataFrame, location: str, min_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Write the `release` table, without ids, and the `levels` document. Returns the released rows with their ids."""
    store = Store(persons.sparkSession, location)
    with_levels = stash(assign_release_levels(persons, min_size))
    released = with_levels.filter(F.col("release_level").isNotNull())
    # Sort by hash, because in the original order a row's position in the files would reveal its id.
    anonymized = released.drop("id").sortWithinPartitions(
        F.xxhash64("release_level", *ATTRIBUTES)
    )
    counts, _ = run_concurrently(
        store.spark,
        lambda: dict(with_levels.groupBy("release_level").count().collect()),
        lambda: store.replace("release", anonymized),
    )
    level_summary = {
        f"level_{level}": counts.get(level, 0)
        for level in range(len(SUPPRESSION_ORDER) + 1)
    }
    level_summary["withheld"] = counts.get(None, 0)
    store.replace_document("levels", level_summary)
    store.commit()
    logger.info("Released %s: %s", location, level_summary)
    return released


def compare_policies(
    persons: DataFrame,
    config: Questions,
    min_size: int = MIN_GROUP_SIZE,
    max_exposed_percent: int = 5,
) -> DataFrame:
    """Compare group sizes under 27 policies: location, age and provider each kept (0), generalized (1) or suppressed (2).

    `chosen` marks the policy with the most safe groups among those with at most `max_exposed_percent` of rows in small groups.
    """
    is_senior = F.coalesce(
        band_start(F.col("age_group")) >= config.senior_age, F.lit(False)
    )
    is_user = F.coalesce(config.is_user(), F.lit(False))
    generalizations = {
        "place_level": {"city": F.lit(None), "country": F.col("country")},
        "provider_level": {"email_provider": is_user.cast("string")},
        "age_level": {"age_group": is_senior.cast("string")},
    }
    # A zero-weight placeholder row makes every policy appear even for an empty table.
    placeholder = persons.sparkSession.range(0, 1, 1, 1).select(F.lit(0).alias("size"))
    groups = persons.select(*ATTRIBUTES, F.lit(1).alias("size")).unionByName(
        placeholder, allowMissingColumns=True
    )
    # Aggregating after each dimension keeps the fan-out far below 27 rows per group.
    for dimension, generalized_cols in generalizations.items():
        level = F.col(dimension)
        groups = groups.withColumn(dimension, F.explode(F.lit([0, 1, 2]))).withColumns(
            {
                name: F.when(level == 0, F.col(name)).when(level == 1, expr)
                for name, expr in generalized_cols.items()
            }
        )
        groups = groups.groupBy(*groups.drop("size").columns).agg(
            F.sum("size").alias("size")
        )

    policy_cols = ["place_level", "age_level", "provider_level"]
    is_small = F.col("size").between(1, min_size - 1)
    policies = groups.groupBy(*policy_cols).agg(
        F.count_if(F.col("size") >= min_size).alias("safe_groups"),
        F.count_if(is_small).alias("small_groups"),
        total("size", is_small).alias("exposed_rows"),
        (total("size", is_small) * 100 <= total("size") * max_exposed_percent).alias(
            "chosen"
        ),
    )
    is_best = (
        F.row_number().over(
            Window.orderBy(F.desc("chosen"), F.desc("safe_groups"), *policy_cols)
        )
        == 1
    )
    return policies.withColumn("chosen", F.col("chosen") & is_best)
