"""Partition coordinates into map cells with a minimum point count, to publish instead of exact locations.

Cells are split at the median, alternating between latitude and longitude, as long as both halves have enough points
(the Mondrian method of LeFevre, DeWitt and Ramakrishnan). Large cells are split in distributed passes, one level
per pass. Once a cell fits in a single task, its remaining splits are computed locally.
"""

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maskline.operators.skew import salted_lookup_join
from maskline.sources.scratch import stash

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_AXES = ("latitude", "longitude")
_BOUNDS = ("min_latitude", "max_latitude", "min_longitude", "max_longitude")
_CELL_SCHEMA = "cell string, point_count bigint, " + ", ".join(
    f"{name} double" for name in _BOUNDS
)

_MAX_TASK_POINTS = 2_000_000
_MAX_BROADCAST_CELLS = 500_000
_BINS = 2_048


def partition_map(
    points: DataFrame, min_points: int = 50, max_task_points: int | None = None
) -> DataFrame:
    """Partition rows with a valid `latitude` and `longitude`, and return each leaf cell's point count and bounds.

    A cell's name is 'r' followed by a '0' or '1' for the lower or upper half of each split. `max_task_points`
    limits the number of points processed locally by one task and does not affect the result.
    """
    valid_points = points.where(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    )
    point_count = valid_points.count()
    # Distributed splitting stops at 50-100% of this size, which yields roughly one cell per core.
    target_size = (
        3 * point_count // (2 * points.sparkSession.sparkContext.defaultParallelism)
    )
    max_task_points = max_task_points or min(
        _MAX_TASK_POINTS, max(target_size, 2 * min_points)
    )

    # Adding 0.0 normalizes -0.0 to 0.0.
    points = valid_points.select(
        *((F.col(axis) + 0.0).alias(axis) for axis in _AXES)
    ).withColumns(
        {
            "cell": F.lit("r"),
            "size": F.lit(point_count).cast("long"),
            "is_final": F.lit(False),
        }
    )
    is_large = (F.col("size") > max_task_points) & ~F.col("is_final")
    points_by_depth = [points.where(~is_large)]
    while not points.where(is_large).isEmpty():
        depth = len(points_by_depth) - 1
        max_cells = min(2**depth, point_count // max_task_points)
        points = stash(
            _split_cells_once(
                points.where(is_large),
                _AXES[depth % 2],
                min_points,
                max_task_points,
                max_cells,
            )
        )
        points_by_depth.append(points.where(~is_large))

    points = reduce(DataFrame.unionByName, points_by_depth)
    bounds = (agg_func(axis) for axis in _AXES for agg_func in (F.min, F.max))
    final_cells = points.where("is_final").groupBy("cell").agg(F.count("*"), *bounds)
    small_cells = (
        points.where(~F.col("is_final")).select("cell", *_AXES).groupBy("cell")
    )
    cells = small_cells.applyInPandas(
        lambda pdf: _partition_cell_locally(pdf, min_points), _CELL_SCHEMA
    ).union(final_cells)
    return cells.where(F.col("point_count") >= min_points)


def _split_cells_once(
    points: DataFrame, axis: str, min_points: int, max_task_points: int, max_cells: int
) -> DataFrame:
    """Split each cell at its median on `axis`, or mark its points as final if the cell cannot be split."""
    value, size, low, high, cumulative_count = (
        F.col(name) for name in (axis, "size", "low", "high", "at_most")
    )

    def join_median_ranges(median_ranges: DataFrame) -> DataFrame:
        if max_cells <= _MAX_BROADCAST_CELLS:
            return points.join(F.broadcast(median_ranges), "cell")
        return salted_lookup_join(points, median_ranges, ["cell"], spread_by=_AXES)

    # Each pass narrows the range containing a cell's median to one histogram bin, which avoids sorting the cell.
    # Once the range contains few enough points, each distinct value gets its own bin.
    points_with_ranges = points.withColumns(
        {"low": F.lit(-180.0), "high": F.lit(180.0), "inside": size, "at_most": size}
    )
    bin_index = F.floor(F.try_divide(value - low, high - low) * _BINS)
    while True:
        bins = points_with_ranges.where(value.between(low, high)).groupBy(
            "cell",
            "size",
            (cumulative_count - F.col("inside")).alias("below"),
            F.when(F.col("inside") <= max_task_points, value).otherwise(bin_index),
        )
        histogram = bins.agg(
            F.min(axis).alias("low"),
            F.max(axis).alias("high"),
            F.count("*").alias("inside"),
        )
        running_total = F.col("below") + F.sum("inside").over(
            Window.partitionBy("cell").orderBy("low")
        )
        has_median = (2 * cumulative_count >= size) & (
            2 * (cumulative_count - F.col("inside")) < size
        )
        median_ranges = histogram.withColumn("at_most", running_total).where(has_median)
        median_ranges = stash(
            median_ranges.select("cell", "low", "high", "inside", "at_most")
        )
        points_with_ranges = join_median_ranges(median_ranges)
        if median_ranges.where(low < high).isEmpty():
            break

    is_final = F.least(cumulative_count, size - cumulative_count) < min_points
    is_lower = value <= high
    return points_with_ranges.select(
        *_AXES,
        F.concat("cell", F.when(is_final, "").when(is_lower, "0").otherwise("1")).alias(
            "cell"
        ),
        F.when(is_final, size)
        .when(is_lower, cumulative_count)
        .otherwise(size - cumulative_count)
        .alias("size"),
        is_final.alias("is_final"),
    )


def _partition_cell_locally(points: pd.DataFrame, min_points: int) -> pd.DataFrame:
    cells = _iter_leaf_cells(
        points["cell"].iloc[0], points[list(_AXES)].to_numpy(), min_points
    )
    return pd.DataFrame(cells, columns=["cell", "point_count", *_BOUNDS])


def _iter_leaf_cells(name: str, points: np.ndarray, min_points: int) -> Iterator[tuple]:
    stack = [(name, points)]
    while stack:
        name, points = stack.pop()
        values = points[:, (len(name) - 1) % 2]
        median_index = (len(values) - 1) // 2
        is_lower = values <= np.partition(values, median_index)[median_index]
        if min_points <= is_lower.sum() <= len(values) - min_points:
            stack += [(name + "0", points[is_lower]), (name + "1", points[~is_lower])]
        else:
            min_coords = points.min(axis=0)
            max_coords = points.max(axis=0)
            yield name, len(points), min_coords[0], max_coords[0], min_coords[
                1
            ], max_coords[1]
