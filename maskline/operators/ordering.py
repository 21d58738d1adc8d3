"""Row numbers, running totals and lag/lead values without sorting a table or a large group in a single task."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from maskline.operators.sizing import get_max_shuffle_partitions, estimate_shuffle_tasks
from maskline.operators.skew import find_hot_keys, join_null_safe, key_hash
from maskline.sources.scratch import stash

_SLICE_COLUMN = "_slice"


def with_global_row_number(
    df: DataFrame, order_cols: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from `start`, ordered by `order_cols`, which must form a unique key.

    Each task numbers one range partition. The partitions are checkpointed, so the numbers cannot change when
    an executor is lost. Each is then offset by the row count of all earlier partitions, which takes one count per task.
    """
    local_index = F.monotonically_increasing_id() - F.shiftleft(
        F.spark_partition_id().cast("long"), 33
    )
    max_partitions = get_max_shuffle_partitions(df)
    observation = Observation()
    # The sketch's capacity exceeds the partition count, so its counts are exact. This saves a scan of the checkpoint.
    partition_sizes = F.call_function(
        "approx_top_k",
        F.col(_SLICE_COLUMN),
        F.lit(max_partitions),
        F.lit(2 * max_partitions + 8),
    ).alias("sizes")
    sliced_df = stash(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns({_SLICE_COLUMN: F.spark_partition_id(), output_col: local_index})
        .observe(observation, partition_sizes)
    )
    return _apply_slice_offsets(
        sliced_df, dict(observation.get["sizes"]), output_col, F.col(output_col) + start
    )


def with_running_total(
    df: DataFrame, order_cols: Sequence[str], amount_col: str, output_col: str
) -> DataFrame:
    """Add the sum of `amount_col` over all preceding rows, using range partitions as in `with_global_row_number`."""
    sliced_df = stash(
        df.repartitionByRange(*order_cols).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )
    local_prefix_sum = F.sum(amount_col).over(
        Window.partitionBy(_SLICE_COLUMN).orderBy(*order_cols)
    ) - F.col(amount_col)
    return _apply_slice_offsets(
        sliced_df,
        dict(sliced_df.groupBy(_SLICE_COLUMN).sum(amount_col).collect()),
        output_col,
        local_prefix_sum,
    )


def with_group_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add per-group window columns, ordered by `order_cols`, which must be unique within a group.

    Adds `position` (1-based), `group_size`, and the structs `first`, `previous` and `next`, which hold the
    `order_cols` and `carry` columns of those rows. Null group keys compare as equal. Spark prunes unused columns.

    Skewed groups are split into range partitions (slices) that are processed in parallel, each with boundary values
    from the other slices. Detecting hot keys triggers a Spark job, so `df` should be cheap to re-read.
    """
    row_struct = F.struct(*order_cols, *carry)
    hot_keys = find_hot_keys(df, group_cols)
    sliced_df, partition_cols = (
        (
            _slice_hot_groups(df, group_cols, order_cols, carry, hot_keys),
            [*group_cols, _SLICE_COLUMN],
        )
        if hot_keys
        else (df, group_cols)
    )
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_exprs = {
        "position": F.row_number().over(window).cast("long"),
        "group_size": F.count("*").over(unbounded_window),
        "first": F.first(row_struct).over(unbounded_window),
        "previous": F.lag(row_struct).over(window),
        "next": F.lead(row_struct).over(window),
    }
    if hot_keys:
        boundaries = F.col("_beyond")
        window_exprs = {
            "position": window_exprs["position"]
            + F.coalesce(boundaries["rows_before"], F.lit(0)),
            "group_size": F.coalesce(
                boundaries["group_size"], window_exprs["group_size"]
            ),
            "first": F.coalesce(boundaries["first"], window_exprs["first"]),
            "previous": F.coalesce(window_exprs["previous"], boundaries["previous"]),
            "next": F.coalesce(window_exprs["next"], boundaries["next"]),
        }
    return sliced_df.withColumns(window_exprs).drop(_SLICE_COLUMN, "_beyond")


def _apply_slice_offsets(
    sliced_df: DataFrame,
    slice_totals: dict[int, int],
    output_col: str,
    local_value: Column,
) -> DataFrame:
    """Set `output_col` to `local_value` plus the totals of all earlier slices."""
    offsets = accumulate(
        (
            slice_totals.get(slice_id, 0)
            for slice_id in range(max(slice_totals, default=0))
        ),
        initial=0,
    )
    offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        F.col(_SLICE_COLUMN)
    ]
    return sliced_df.withColumn(output_col, local_value + offset).drop(_SLICE_COLUMN)


def _slice_hot_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    carry: Sequence[str],
    hot_keys: dict[int, int],
) -> DataFrame:
    """Add a slice id and the `_beyond` struct of boundary values to rows with hot keys. Other rows get nulls."""
    is_hot = key_hash(group_cols).isin(list(hot_keys))
    partitioned_df = df.filter(is_hot).repartitionByRange(
        estimate_shuffle_tasks(df), *group_cols, *order_cols
    )
    hot_df = stash(partitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id()))

    row_struct = F.struct(*order_cols, *carry)
    slice_stats_df = hot_df.groupBy(*group_cols, _SLICE_COLUMN).agg(
        F.count("*").alias("_size"),
        F.min(row_struct).alias("_head"),
        F.max(row_struct).alias("_tail"),
    )
    window = Window.partitionBy(*group_cols).orderBy(_SLICE_COLUMN)
    boundaries = F.struct(
        (F.sum("_size").over(window) - F.col("_size")).alias("rows_before"),
        F.sum("_size").over(Window.partitionBy(*group_cols)).alias("group_size"),
        F.first("_head").over(window).alias("first"),
        F.lag("_tail").over(window).alias("previous"),
        F.lead("_head").over(window).alias("next"),
    )
    # Safe to broadcast: a slice ends at a partition or hot group boundary, so there are at most two per task.
    boundaries_df = F.broadcast(
        slice_stats_df.select(*group_cols, _SLICE_COLUMN, boundaries.alias("_beyond"))
    )
    hot_df = join_null_safe(hot_df, boundaries_df, [*group_cols, _SLICE_COLUMN])
    return hot_df.unionByName(df.filter(~is_hot), allowMissingColumns=True)
