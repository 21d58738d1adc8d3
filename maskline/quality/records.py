"""Data quality audits of unmasked records: rule failures, schemas, value formats and duplicates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maskline.functions import json_values as J
from maskline.functions.counts import total
from maskline.functions.text import sha256_hex, value_shape
from maskline.functions.times import utc_day
from maskline.operators.cleaning import CLEANERS, clean, filter_valid_records
from maskline.operators.decoding import parse_records
from maskline.operators.duplicates import with_fingerprint
from maskline.operators.ranking import top_n_per_group
from maskline.operators.reshaping import unpivot_fields, create_label_rows
from maskline.operators.validation import (
    NOT_OBJECT,
    cleaning_failure_conditions,
    is_valid,
    validate_for_load,
    validation_failure_conditions,
)
from maskline.sources.scratch import stash


def count_failure_combinations(decoded: DataFrame) -> DataFrame:
    """Evaluate every rule independently on each JSON object and count each combination of failures."""
    failure_conditions = {
        **validation_failure_conditions(),
        **cleaning_failure_conditions(),
    }
    json_objects = decoded.filter(~failure_conditions.pop(NOT_OBJECT))
    failure_flags = json_objects.select(
        *(condition.alias(rule) for rule, condition in failure_conditions.items())
    )
    return failure_flags.groupBy(*failure_conditions).agg(
        F.count("*").alias("record_count")
    )


def profile_json_schema(raw: DataFrame) -> DataFrame:
    """Profile record and address keys by JSON type, with their frequency and first and last dates seen."""

    def profile_keys(parent: str, members_col: str) -> Column:
        def to_profile_entry(entry: Column) -> Column:
            return _schema_profile_entry(
                F.lit(parent), entry["key"], J.json_type(entry["value"])
            )

        return F.coalesce(
            F.transform(F.map_entries(members_col), to_profile_entry), F.array()
        )

    # Emit one null-key sentinel entry per record to get the total record count without parsing twice.
    sentinel = F.array(_schema_profile_entry(*[F.lit(None).cast("string")] * 3))
    entries = F.concat(
        sentinel,
        profile_keys("record", "members"),
        profile_keys("address", "address_members"),
    )
    json_objects = parse_records(raw).filter(F.col("members").isNotNull())
    counts = stash(
        json_objects.select("fetched_at", F.inline(entries))
        .groupBy("parent", "key_name", "json_type")
        .agg(
            F.count("*").alias("record_count"),
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
        )
    )
    total_records = (
        counts.filter(F.col("parent").isNull()).select("record_count").scalar()
    )
    return counts.filter(F.col("parent").isNotNull()).select(
        "parent",
        J.string_value(F.col("key_name")).alias("key_name"),
        "json_type",
        "record_count",
        (F.col("record_count") / total_records).alias("record_share"),
        utc_day(F.col("first")).alias("first_day"),
        utc_day(F.col("last")).alias("last_day"),
    )


def profile_value_formats(df: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Return the row count, distinct count and share of each format among a field's non-null values."""
    value_counts = unpivot_fields(df, fields).dropna().groupBy("field", "value").count()
    format_counts = value_counts.groupBy(
        "field", value_shape(F.col("value")).alias("shape")
    ).agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_values"))
    non_null_counts = F.create_map(
        *(
            expr
            for name, value in fields.items()
            for expr in (F.lit(name), F.count(value))
        )
    )
    return format_counts.withColumn(
        "field_share",
        F.col("row_count") / df.agg(non_null_counts).scalar()[F.col("field")],
    )


def measure_cleaning_impact(decoded: DataFrame) -> DataFrame:
    """Count each cleaned field's changed and emptied values, and its distinct values before and after cleaning."""
    field = F.col("field")
    before = F.col("before")
    after = F.col("after")
    values = unpivot_fields(
        filter_valid_records(decoded),
        {name: F.col(name) for name in CLEANERS},
        value="before",
    ).dropna()
    # Clean each distinct value once rather than once per record.
    cleaned_value = F.coalesce(
        *(F.when(field == name, cleaner(before)) for name, cleaner in CLEANERS.items())
    )
    value_counts = (
        values.groupBy("field", "before").count().withColumn("after", cleaned_value)
    )
    cleaned_value_stats = value_counts.groupBy("field", "after").agg(
        total("count").alias("value_count"),
        total("count", before != after).alias("changed_count"),
        total("count", (before != after) & (after == "")).alias("emptied_count"),
        F.count("*").alias("distinct_before"),
    )
    metric_cols = cleaned_value_stats.columns[2:]
    all_fields = create_label_rows(decoded.sparkSession, "field", list(CLEANERS))
    field_groups = cleaned_value_stats.unionByName(
        all_fields, allowMissingColumns=True
    ).groupBy("field")
    return field_groups.agg(
        *(total(name).alias(name) for name in metric_cols),
        F.count("after").alias("distinct_after")
    )


def compute_duplicate_cohorts(decoded: DataFrame) -> DataFrame:
    """Count records by the UTC day their identity was first seen and the number of days since."""
    day = utc_day(F.col("fetched_at")).alias("day")
    # Pre-aggregate to at most one row per identity and day, regardless of the number of duplicates.
    daily_counts = with_fingerprint(clean(decoded)).groupBy("identity", day).count()
    daily_counts = daily_counts.withColumn(
        "first_day", F.min("day").over(Window.partitionBy("identity"))
    )
    cohorts = daily_counts.groupBy(
        "first_day", F.datediff("day", "first_day").alias("days_later")
    ).agg(F.sum("count").alias("record_count"), F.count("*").alias("identity_count"))
    cohort_size = F.max("identity_count").over(Window.partitionBy("first_day"))
    return cohorts.withColumn("cohort_share", F.col("identity_count") / cohort_size)


def sample_rejected_records(decoded: DataFrame, rows_per_stratum: int = 5) -> DataFrame:
    """Sample rejects deterministically, stratified by UTC day and reason. Weights sum to the total reject count."""
    strata_cols = ["fetch_day", "reason"]
    invalid_records = (
        validate_for_load(decoded)
        .filter(~is_valid())
        .withColumnRenamed("verdict", "reason")
    )
    rejects = stash(
        invalid_records.select(
            "seq", utc_day(F.col("fetched_at")).alias("fetch_day"), "reason", "record"
        )
    )
    sample = top_n_per_group(
        rejects,
        strata_cols,
        [sha256_hex(F.col("seq").cast("string"))],
        rows_per_stratum,
        "draw",
    )
    stratum_counts = rejects.groupBy(*strata_cols).agg(
        F.count("*").alias("stratum_rows")
    )
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(rows_per_stratum))
    return sample.join(stratum_counts, strata_cols).select(
        *rejects.columns, "stratum_rows", weight.alias("weight")
    )


def _schema_profile_entry(parent: Column, key: Column, json_type: Column) -> Column:
    return F.struct(
        parent.alias("parent"), key.alias("key_name"), json_type.alias("json_type")
    )
