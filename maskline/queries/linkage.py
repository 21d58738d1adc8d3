"""Record linkage queries that identify typed records belonging to the same person."""

from pyspark.sql import DataFrame, SparkSession

from maskline.linkage import clusters, emails, typos
from maskline.queries.defaults import YEAR
from maskline.sources.scratch import allocate_scratch_folder
from maskline.sources.store import Store
from maskline.sources.tables import read_records, read_table


def residence_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the residence periods for each email address, with start and end times."""
    return emails.build_residence_periods(read_table(spark, data_dir, "typed_records"))


def email_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find email addresses with conflicting records, which exact deduplication treats as different people."""
    return emails.find_conflicts(read_records(spark, data_dir, "typed_records"))


def near_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find record pairs with the same birthday and country and a small edit distance between their names."""
    return typos.find_near_duplicate_pairs(read_table(spark, data_dir, "typed_records"))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records into connected components linked by shared emails and phones."""
    return clusters.with_cluster_sizes(
        clusters.assign_clusters(read_table(spark, data_dir, "typed_records"))
    )


def golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each cluster into one masked golden record, store the records, and read them back."""
    store = Store(spark, allocate_scratch_folder(spark, "golden"))
    store.replace(
        "people",
        clusters.build_golden_records(
            read_table(spark, data_dir, "typed_records"), YEAR
        ),
    )
    store.commit()
    return store.read("people")
