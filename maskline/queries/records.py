"""Queries that run each stage of the load pipeline separately so its output can be inspected."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskline.functions import json_values as J
from maskline.functions.evaluation import bind
from maskline.operators import cleaning, duplicates, masking, pages, screening
from maskline.operators.decoding import TEXT_FIELDS, decode_elements, flatten_json
from maskline.plans.triage import split_by_verdict
from maskline.queries.defaults import YEAR, read_decoded_records
from maskline.sources.scratch import allocate_scratch_folder
from maskline.sources.tables import read_records


def unwrap_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode delivered pages into one row per element, numbered in arrival order."""
    records_df = pages.explode_pages_with_arrival_no(
        read_records(spark, data_dir, "api_responses")
    )
    email = bind(
        J.get_member(J.object_value(F.col("element")), "email"), J.string_value
    ).alias("email")
    return records_df.select(
        *pages.REQUEST_KEY,
        "record_pos",
        "received_at",
        "arrival_no",
        "json_type",
        email,
        "record"
    )


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the JSON records into typed columns and list their missing, null and unexpected keys."""
    return flatten_json(read_records(spark, data_dir, "raw_records"), ["seq"])


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected JSON records to separate folders and return each record's validation result."""
    store = split_by_verdict(
        read_decoded_records(spark, data_dir),
        ["seq", "fetched_at"],
        allocate_scratch_folder(spark, "validated"),
    )
    return store.read("records").select("seq", "verdict")


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable JSON records with standardized names, emails and phone numbers."""
    return cleaning.clean(read_decoded_records(spark, data_dir)).select(
        "seq", *TEXT_FIELDS
    )


def dedup_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by fingerprint, returning each first record with its occurrence count."""
    # Email is part of the fingerprint, so adding it to the grouping key avoids a sort without changing the groups.
    deduplicated_df = duplicates.deduplicate_records(
        _read_fingerprinted_records(spark, data_dir), ["seq"], key=["identity", "email"]
    )
    return deduplicated_df.select("seq", "email", "copies")


def dedup_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate record with the sequence number of its first occurrence."""
    duplicates_df = duplicates.find_duplicates(
        _read_fingerprinted_records(spark, data_dir), ["seq"]
    )
    return duplicates_df.select(
        "seq", F.col("first.seq").alias("first_seq"), "occurrence", "email"
    )


def anonymize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the JSON records without validating, cleaning or deduplicating them first."""
    return masking.anonymize(read_decoded_records(spark, data_dir), YEAR, ["seq"])


def record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched record's load outcome and the id of its corresponding stored row."""
    validated_df = pages.explode_pages(
        read_records(spark, data_dir, "api_responses"),
        condense=_validate_and_mask_elements,
    )
    lineage_df = screening.trace_record_outcomes(validated_df, pages.ARRIVAL_ORDER)
    return lineage_df.select(*pages.REQUEST_KEY, "record_pos", "fate", "stored_id")


def _read_fingerprinted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.with_fingerprint(
        cleaning.clean(read_decoded_records(spark, data_dir))
    ).select("identity", "seq", "email")


def _validate_and_mask_elements(elements: DataFrame, keep: Sequence[str]) -> DataFrame:
    return screening.validate_and_mask(decode_elements(elements), YEAR, keep)
