"""Distinct counts, frequent values and quantiles from mergeable sketches. Only the sketches are shuffled."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskline.operators.reshaping import unpivot_fields

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
_TASKS_PER_MERGE = 512


def build_hll_sketch(value: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, hashing them first so empty strings are not skipped."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), _HLL_BITS)


def estimate_distinct_counts(
    df: DataFrame, group_col: str, fields: Mapping[str, Column]
) -> DataFrame:
    """Return the exact `value_count` and approximate `distinct_estimate` for each group and field."""
    unpivoted = unpivot_fields(df, fields, [group_col])
    sketches = _aggregate_sketches(
        unpivoted,
        [group_col, "field"],
        build_hll_sketch(F.col("value")),
        F.hll_union_agg("sketch"),
    )
    return sketches.select(
        group_col,
        "field",
        "value_count",
        F.hll_sketch_estimate("sketch").alias("distinct_estimate"),
    )


def find_frequent_values(
    df: DataFrame, fields: Mapping[str, Column], min_support: float = 0.002
) -> DataFrame:
    """Find every `item` in at least `min_support` of a field's non-null rows, and none below half that fraction.

    The frequent-items sketch is sized to keep the error below `min_support / 8`.
    """
    top_k = F.lit(int(2 / min_support))
    max_items_tracked = F.lit(int(24 / min_support))
    sketches = _aggregate_sketches(
        unpivot_fields(df, fields).dropna(),
        ["field"],
        F.call_function("approx_top_k_accumulate", F.col("value"), max_items_tracked),
        F.call_function("approx_top_k_combine", F.col("sketch"), max_items_tracked),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    candidates = sketches.select("field", "value_count", F.inline(top_items))
    frequent_items = candidates.filter(
        F.col("count") >= F.col("value_count") * (0.75 * min_support)
    )
    return frequent_items.select(
        "field", "item", "value_count", F.col("count").alias("count_estimate")
    )


def estimate_quantiles(
    df: DataFrame, group_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles per group. Each result is an observed value with a rank error of at most 0.05%."""
    estimates = F.percentile_approx(
        value_col, [percentile / 100 for percentile in percentiles], 2_000
    )
    aggregated = (
        df.dropna(subset=[value_col])
        .groupBy(group_col)
        .agg(F.count("*").alias("row_count"), estimates.alias("values"))
    )
    quantiles = aggregated.select(
        group_col, "row_count", F.posexplode("values").alias("index", value_col)
    )
    return quantiles.select(
        group_col,
        F.lit(list(percentiles))[F.col("index")].alias("percentile"),
        "row_count",
        value_col,
    )


def _aggregate_sketches(
    df: DataFrame, keys: Sequence[str], build_expr: Column, merge_expr: Column
) -> DataFrame:
    """Aggregate `value_count` and `sketch` per group in two stages, so no task has to merge every task's sketch."""
    bucketed = df.withColumn(
        "lane", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
    ).groupBy(*keys, "lane")
    partial_sketches = bucketed.agg(
        F.count("value").alias("value_count"), build_expr.alias("sketch")
    )
    return partial_sketches.groupBy(*keys).agg(
        F.sum("value_count").alias("value_count"), merge_expr.alias("sketch")
    )
