"""Exact deduplication of records that match, after cleaning, on every field except the source id.

Records are compared by `identity`, a SHA-256 fingerprint of their canonically serialized fields. Shuffles and
streaming state therefore hold 32 bytes per record instead of the full record, and no plaintext.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskline.functions.text import sha256_hex
from maskline.operators.decoding import TEXT_FIELDS, canonical_row
from maskline.operators.ordering import with_group_positions
from maskline.sources.scratch import stash


def record_fingerprint() -> Column:
    """Return the SHA-256 fingerprint of a cleaned, decoded record."""
    return F.unhex(
        sha256_hex(F.concat(F.to_json(F.array(*TEXT_FIELDS)), "other_fields"))
    )


def with_fingerprint(cleaned_df: DataFrame) -> DataFrame:
    """Add the `identity` fingerprint to cleaned, decoded records."""
    return cleaned_df.withColumn("identity", record_fingerprint())


def with_row_fingerprint(
    df: DataFrame, exclude_cols: Sequence[str] = ("id",)
) -> DataFrame:
    """Add the `identity` fingerprint to typed rows of any schema, hashing all columns except `exclude_cols`."""
    return df.withColumn(
        "identity", F.unhex(sha256_hex(canonical_row(df.schema, exclude_cols)))
    )


def deduplicate_records(
    df: DataFrame, order_cols: Sequence[str], key: Sequence[str] = ("identity",)
) -> DataFrame:
    """Return the earliest record per `key`, ordered by `order_cols`, with the key's row count as `copies`."""
    other_cols = [name for name in df.columns if name not in (*order_cols, *key)]
    # The minimum of a single primitive column uses a hash aggregate, whereas a struct requires a sort aggregate.
    is_single_column = len(order_cols) == 1 and not other_cols
    earliest_row = F.min_by(F.struct(*order_cols, *other_cols), F.struct(*order_cols))
    first_expr = (
        F.struct(F.min(order_cols[0]).alias(order_cols[0]))
        if is_single_column
        else earliest_row
    )
    deduplicated_df = df.groupBy(*key).agg(
        first_expr.alias("_first"), F.count("*").alias("copies")
    )
    return deduplicated_df.select(*key, "_first.*", "copies")


def find_duplicates(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Return all records except the earliest for each `identity`.

    Adds `occurrence`, which starts at 2, and the struct `first` with the `order_cols` of the earliest record.
    """
    windowed_df = with_group_positions(stash(df), ["identity"], order_cols)
    return windowed_df.filter(F.col("position") > 1).select(
        *df.columns, "first", F.col("position").alias("occurrence")
    )
