"""Validate, mask, deduplicate and number a load's decoded records, parsing each record only once."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskline.functions.counts import total
from maskline.operators.cleaning import standardize
from maskline.operators.duplicates import deduplicate_records, record_fingerprint
from maskline.operators.masking import build_attribute_policy, build_masking_expressions
from maskline.operators.ordering import with_global_row_number
from maskline.operators.skew import salted_lookup_join
from maskline.operators.validation import MALFORMED, VALID, is_valid, validate_for_load
from maskline.schemas import ATTRIBUTES
from maskline.sources.scratch import stash


def validate_and_mask(
    decoded: DataFrame, year: int, keep_cols: Sequence[str]
) -> DataFrame:
    """Validate, clean and mask without a shuffle, returning one narrow row per record, including `keep_cols`.

    Every row has a `verdict`. Valid records have their `identity` and the four attributes. Rejected records have
    their unmasked `record` instead.
    """
    return standardize(validate_for_load(decoded)).select(
        *keep_cols, "verdict", *_validated_columns(year)
    )


def deduplicate_persons(validated: DataFrame, arrival_cols: Sequence[str]) -> DataFrame:
    """Return each person's `identity`, attributes and earliest arrival. Rejects are filtered out before the shuffle."""
    valid_records = validated.filter(is_valid()).select(
        "identity", *ATTRIBUTES, *arrival_cols
    )
    # The identity determines the attributes, so adding them to the key gives the same result and avoids a sort.
    return deduplicate_records(
        valid_records, arrival_cols, key=["identity", *ATTRIBUTES]
    ).drop("copies")


def validation_count_aggregates(weight: Column | None = None) -> list[Column]:
    """Return the `fetched`, `valid` and `cleaned` aggregates. Each validated row counts once, or `weight` times."""
    stages = {
        "fetched": None,
        "valid": F.col("verdict").isin(VALID, MALFORMED),
        "cleaned": is_valid(),
    }
    return [
        total(F.lit(1) if weight is None else weight, condition).alias(name)
        for name, condition in stages.items()
    ]


def stage_counts(validated: DataFrame) -> DataFrame:
    """Return one row with the record count at each stage of a load."""
    groups = validated.groupBy("verdict", "identity").agg(F.count("*").alias("copies"))
    return groups.agg(
        *validation_count_aggregates(F.col("copies")),
        total(F.col("copies") - 1, is_valid()).alias("duplicate"),
        *(F.count("identity").alias(stage) for stage in ("unique", "anonymized")),
    )


def trace_record_outcomes(
    validated: DataFrame, arrival_cols: Sequence[str]
) -> DataFrame:
    """Return each record's outcome as `fate` (rejection reason, 'duplicate' or 'stored') and its `stored_id`."""
    records = stash(validated.select(*arrival_cols, "verdict", "identity"))
    valid_records = records.filter(is_valid())
    # The identity dominates the row size, so keep it only where it is needed to join back to duplicates.
    has_duplicates = F.col("copies") > 1
    deduplicated = deduplicate_records(
        valid_records.drop("verdict"), arrival_cols
    ).withColumn("identity", F.when(has_duplicates, F.col("identity")))
    # Materialize because row numbering reads its input twice, first to choose the partition ranges.
    ids = with_global_row_number(stash(deduplicated), arrival_cols, "stored_id")
    unique_outcomes = ids.filter(~has_duplicates).select(
        *arrival_cols, F.lit("stored").alias("fate"), "stored_id"
    )

    id_lookup = ids.filter(has_duplicates).select(
        "identity", "stored_id", F.struct(*arrival_cols).alias("_first")
    )
    duplicates = salted_lookup_join(
        valid_records, id_lookup, ["identity"], spread_by=arrival_cols, how="inner"
    )
    outcome = F.when(F.struct(*arrival_cols) == F.col("_first"), "stored").otherwise(
        "duplicate"
    )
    duplicate_outcomes = duplicates.select(
        *arrival_cols, outcome.alias("fate"), "stored_id"
    )

    rejected_outcomes = records.filter(~is_valid()).select(
        *arrival_cols, F.col("verdict").alias("fate")
    )
    return unique_outcomes.unionByName(duplicate_outcomes).unionByName(
        rejected_outcomes, allowMissingColumns=True
    )


@cache
def _validated_columns(year: int) -> tuple[Column, ...]:
    valid_exprs = {
        "identity": record_fingerprint(),
        **build_masking_expressions(build_attribute_policy(year)),
    }
    return (
        *(F.when(is_valid(), expr).alias(name) for name, expr in valid_exprs.items()),
        F.when(~is_valid(), F.col("record")).alias("record"),
    )
