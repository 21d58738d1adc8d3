"""Estimate usage report counts from a random sample of the persons table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskline.operators.report import Questions
from maskline.sources.store import Store

_Z_95 = 1.96


def save_sample(
    persons: DataFrame, location: str, inverse_fraction: int = 10, seed: int = 0
) -> Store:
    """Save a Bernoulli sample as the `sample` table, including each row with probability `1 / inverse_fraction`.

    Rows are selected by a hash of `id`, so the sample is independent of the other columns and of partitioning.
    """
    normalized_hash = F.xxhash64(F.lit(seed), "id") / float(2**64) + 0.5
    store = Store(persons.sparkSession, location)
    store.replace("sample", persons.filter(normalized_hash <= 1 / inverse_fraction))
    store.commit(one_in=inverse_fraction)
    return store


def estimate_usage(sample_store: Store, config: Questions) -> DataFrame:
    """Return the `sample_count`, full-table `estimate` and 95% `margin` of error for each `measure`."""
    inverse_fraction = sample_store.facts["one_in"]
    is_user = config.is_user()
    counts = sample_store.read("sample").agg(
        F.count("*").alias("total_users"),
        F.count_if(is_user).alias("gmail_users"),
        F.count_if(is_user & config.is_local()).alias("germany_gmail_users"),
        F.count_if(is_user & config.is_senior()).alias("over_60_gmail_users"),
    )
    sample_count = F.col("sample_count")
    return counts.unpivot([], counts.columns, "measure", "sample_count").withColumns(
        {
            "estimate": sample_count * inverse_fraction,
            "margin": _Z_95
            * F.sqrt(sample_count * inverse_fraction * (inverse_fraction - 1)),
        }
    )
