"""Conflict detection and residence history for typed records that share an email address.

A placeholder address can account for a large share of all records, so hot keys are never processed in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maskline.functions.counts import total
from maskline.functions.text import is_email, sha256_hex
from maskline.operators.cleaning import standardize
from maskline.operators.ordering import with_group_positions
from maskline.operators.reshaping import unpivot_fields
from maskline.operators.sizing import estimate_partition_count
from maskline.operators.skew import find_hot_keys, key_hash
from maskline.sources.scratch import stash, materialize_as_parquet

_COMPARED_FIELDS = {
    "firstnames": "firstname",
    "lastnames": "lastname",
    "phones": "phone",
    "birthdays": "birthday",
    "countries": "address.country",
}


def find_conflicts(typed_df: DataFrame) -> DataFrame:
    """Return the standardized emails with conflicting records, and the distinct count of each compared field.

    Hot keys are aggregated separately. Detecting them triggers a job, so `typed_df` should be cheap to recompute.
    """
    compared_columns = [
        F.col(source).alias(name) for name, source in _COMPARED_FIELDS.items()
    ]
    records = standardize(typed_df.filter(is_email(F.col("email")))).select(
        "email", *compared_columns
    )
    is_hot_key = key_hash(["email"]).isin(
        list(find_hot_keys(records, ["email"], estimate_partition_count(typed_df)))
    )
    email_counts = _count_unskewed_emails(records.filter(~is_hot_key)).unionByName(
        _count_skewed_emails(records.filter(is_hot_key))
    )
    return email_counts.filter(F.greatest(*_COMPARED_FIELDS) > 1)


def build_residence_periods(typed_df: DataFrame) -> DataFrame:
    """Merge each email's consecutive records with the same city and country into periods, in fetch order."""
    location_columns = ["city", "country"]
    order_columns = ["fetched_at", "seq"]
    records = typed_df.filter(is_email(F.col("email")))
    records = records.select(
        F.lower("email").alias("email"),
        *order_columns,
        "address.city",
        "address.country",
    ).dropna()

    is_same_location = (F.col("previous.city") == F.col("city")) & (
        F.col("previous.country") == F.col("country")
    )
    ranked_records = with_group_positions(
        materialize_as_parquet(records),
        ["email"],
        order_columns,
        carry=location_columns,
    )
    period_starts = ranked_records.filter(
        F.col("previous").isNull() | ~is_same_location
    ).select(
        *records.columns,
        F.col("position").alias("start"),
        (F.col("group_size") + 1).alias("end"),
    )
    return with_group_positions(
        stash(period_starts), ["email"], ["start"], carry=["fetched_at"]
    ).select(
        sha256_hex(F.col("email")).alias("email_key"),
        F.col("position").alias("period_no"),
        *location_columns,
        F.col("fetched_at").alias("valid_from"),
        F.col("next.fetched_at").alias("valid_to"),
        (F.coalesce("next.start", "end") - F.col("start")).alias("record_count"),
    )


def _count_unskewed_emails(records: DataFrame) -> DataFrame:
    """Count records and distinct field values for each duplicated email, using a single shuffle.

    All values for an email are held in memory, so no email may have much more than one task's share of the records.
    """
    duplicates = records.withColumn(
        "_size", F.count("*").over(Window.partitionBy("email"))
    ).filter(F.col("_size") > 1)
    return duplicates.groupBy("email").agg(
        F.count("*").alias("record_count"),
        *(
            F.size(F.collect_set(name)).cast("long").alias(name)
            for name in _COMPARED_FIELDS
        ),
    )


def _count_skewed_emails(records: DataFrame) -> DataFrame:
    """Count records and distinct field values per email, unpivoting first to distribute the values across tasks."""
    unpivoted = unpivot_fields(
        records, {name: F.col(name) for name in _COMPARED_FIELDS}, ["email"]
    )
    field = F.col("field")
    return (
        unpivoted.groupBy("email", "field", "value")
        .count()
        .groupBy("email")
        .agg(
            total("count", field == "firstnames").alias("record_count"),
            *(
                F.count_if((field == name) & F.col("value").isNotNull()).alias(name)
                for name in _COMPARED_FIELDS
            ),
        )
    )
