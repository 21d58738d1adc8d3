"""Streaming jobs that consume masked person rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction
from pyspark.sql.streaming import StreamingQuery

from maskline.operators.report import (
    Questions,
    compute_report_from_counts,
    build_usage_segments,
)
from maskline.plans.reporting import write_report_tables
from maskline.privacy.anonymity import MIN_GROUP_SIZE
from maskline.schemas import ATTRIBUTES
from maskline.sources.store import Store
from maskline.streaming.plumbing import start_store_sink


def start_usage_report(
    persons: DataFrame, config: Questions, location: str, checkpoint: str
) -> list[StreamingQuery]:
    """Refresh the usage report after each micro-batch. The only state is a count per country and age band."""
    segments = build_usage_segments(persons, config)
    counts = segments.groupBy(*segments.columns).agg(F.count("*").alias("people"))

    def save_report(all_counts: DataFrame, store: Store) -> None:
        write_report_tables(store, compute_report_from_counts(all_counts, config))

    return [start_store_sink(counts, "complete", location, checkpoint, save_report)]


def start_release_gate(
    persons: DataFrame, location: str, checkpoint: str, min_size: int = MIN_GROUP_SIZE
) -> list[StreamingQuery]:
    """Enforce k-anonymity: append each row to `released` once `min_size` rows with the same attributes have arrived.

    The state stores the first `min_size` ids of each group. Below that threshold they identify the withheld rows;
    once it is reached, later rows are released immediately. A batch only accesses the state of its own groups.
    """
    df = persons.select("id", *ATTRIBUTES)
    # Unlike `collect_list`, PySpark's top-k aggregate uses a bounded buffer in each map task, regardless of group size.
    earliest_rows = InternalFunction.collect_top_k(
        F.struct("batch_time", "id"), min_size, reverse=True
    )
    grouped = df.withColumn("batch_time", F.current_timestamp()).groupBy(*ATTRIBUTES)
    group_state = grouped.agg(
        earliest_rows.alias("first_few"), F.max("batch_time").alias("now")
    )
    changed = group_state.filter(
        F.array_max("first_few.batch_time") == F.col("now")
    ).select("*", F.inline("first_few"))
    # Withhold new rows of groups below the threshold, and release earlier rows of groups that have just reached it.
    is_held = F.size("first_few") < min_size
    overrides = changed.filter(is_held == (F.col("batch_time") == F.col("now"))).select(
        *df.columns, is_held
    )
    updates = df.withColumn("is_held", F.lit(False)).union(overrides)

    def release_batch(batch_df: DataFrame, store: Store) -> None:
        released_df = batch_df.filter(~F.col("is_held")).join(
            batch_df.filter("is_held"), "id", "anti"
        )
        store.append("released", released_df.drop("is_held"))

    return [start_store_sink(updates, "update", location, checkpoint, release_batch)]
