"""Reshaping helpers shared by several operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def unpivot_fields(
    df: DataFrame,
    fields: Mapping[str, Column],
    keep_cols: Sequence[Column | str] = (),
    value: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and field, so a single aggregation can cover all fields."""
    wide_df = df.select(
        *keep_cols, *(column.alias(name) for name, column in fields.items())
    )
    return wide_df.unpivot(
        wide_df.columns[: len(keep_cols)], list(fields), "field", value
    )


def create_label_rows(
    spark: SparkSession, label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Create one row per label. Union these with an aggregation's input so empty groups appear in the result."""
    return spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(labels))).alias(label_col)
    )


def row_count(df: DataFrame) -> Column:
    """Return the row count of `df` as a scalar subquery. An unpartitioned window would run in a single task."""
    return df.agg(F.count("*")).scalar()
