"""Skew handling for joins and writes where one key, such as a placeholder email, has a large share of the rows."""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskline.operators.sizing import (
    get_max_shuffle_partitions,
    estimate_shuffle_tasks,
    is_broadcastable,
)

# Salt buckets are this many times smaller than the average task's input, since several can hash to the same task.
_SALT_BUCKETS_PER_TASK = 4
_SALT_COLUMN = "_piece"
# With this many counters per task, the sketch's error is under a tenth of the average rows per task.
_TRACKED_KEYS_PER_TASK = 32
_MAX_TRACKED_KEYS = 1_000_000
_SKETCHES_PER_MERGE = 128


def key_hash(keys: Sequence[str]) -> Column:
    """Return the key hash used by `find_hot_keys`. A collision only marks a cold key as hot, which is harmless."""
    return F.xxhash64(*keys)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], num_tasks: int | None = None
) -> dict[int, int]:
    """Return a mapping of key hash to salt bucket count for keys with more rows than the average task.

    There are fewer hot keys than tasks. A frequent-items sketch finds them in one scan of the key columns without
    shuffling rows. This is an extra scan, so `df` should be cheap to recompute.
    """
    num_tasks = min(
        num_tasks or estimate_shuffle_tasks(df),
        _MAX_TRACKED_KEYS // _TRACKED_KEYS_PER_TASK,
    )
    top_keys = F.call_function(
        "approx_top_k",
        key_hash(keys),
        F.lit(num_tasks),
        F.lit(num_tasks * _TRACKED_KEYS_PER_TASK),
    )
    partition_groups = df.withColumn(
        _SALT_COLUMN, F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
    ).groupBy(_SALT_COLUMN)
    sketches = partition_groups.agg(
        F.count("*").alias("size"), top_keys.alias("largest")
    )
    frequent_keys = F.filter(
        "largest", lambda entry: 2 * num_tasks * entry["count"] > F.col("size")
    )
    key_counts, rows_per_task = Counter(), 0
    for group_size, entries in sketches.select("size", frequent_keys).collect():
        key_counts.update(dict(entries))
        rows_per_task += group_size / num_tasks
    hot_keys = (
        key for key, count in key_counts.items() if count > max(rows_per_task, 1)
    )
    return {
        key: math.ceil(_SALT_BUCKETS_PER_TASK * key_counts[key] / rows_per_task)
        for key in hot_keys
    }


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on same-named columns using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join `df` with `lookup_df`, which has one or a few rows per key. The join is null-safe.

    Unless `lookup_df` is small enough to broadcast, hot-key rows are salted by the `spread_by` columns, which
    should distinguish them, and the matching lookup rows are replicated per salt bucket. Adaptive query execution
    cannot do this when `lookup_df` was just aggregated by the same keys. If `df` is expensive to compute, pass a
    DataFrame with a similar key distribution as `like` to detect hot keys there. This never changes the result.
    """
    hot_keys = (
        {}
        if is_broadcastable(lookup_df)
        else find_hot_keys(
            df if like is None else like, keys, get_max_shuffle_partitions(df)
        )
    )
    if not hot_keys:
        return join_null_safe(df, lookup_df, keys, how)
    num_buckets = salt_bucket_count(hot_keys, keys)
    salted_df = df.withColumn(_SALT_COLUMN, F.pmod(F.xxhash64(*spread_by), num_buckets))
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return join_null_safe(salted_df, replicated_df, [*keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def repartition_with_salt(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Repartition for a write partitioned by `keys`: one task and file per regular key, and several per hot key."""
    salt = F.pmod(
        F.xxhash64(*spread_by), salt_bucket_count(find_hot_keys(df, keys), keys)
    )
    return df.repartition(estimate_shuffle_tasks(df), *keys, salt)


def salt_bucket_count(hot_keys: dict[int, int], keys: Sequence[str]) -> Column:
    """Return the salt bucket count that `find_hot_keys` assigned to each row's key, or 1 if the key is not hot."""
    if not hot_keys:
        return F.lit(1)
    hashed_key = key_hash(keys)
    buckets_by_key = F.create_map(
        *(F.lit(number).cast("long") for pair in hot_keys.items() for number in pair)
    )
    return F.when(
        hashed_key.isin(list(hot_keys)), buckets_by_key[hashed_key]
    ).otherwise(1)
