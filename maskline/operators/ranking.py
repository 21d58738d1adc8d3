"""Top-N and ranking operators.

Spark applies a limit on `row_number` or `rank` in each map task before the shuffle, so the top-N
operators here shuffle at most N rows (plus any retained ties) per group and task, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int, position_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `position_col`. Ties beyond `n` are dropped."""
    numbered = df.withColumn(
        position_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return numbered.filter(F.col(position_col) <= n).withColumn(
        position_col, F.col(position_col).cast("long")
    )


def first_row_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_cols, order_by, 1, "_position").drop("_position")


def top_n_with_ties(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    max_rank: int,
    rank_col: str,
) -> DataFrame:
    """Return the rows ranked up to `max_rank` in each group. Ties share a rank, leave gaps and are all kept."""
    ranked = df.withColumn(
        rank_col, F.rank().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= max_rank).withColumn(
        rank_col, F.col(rank_col).cast("long")
    )


def rank_groups(groups: DataFrame, size_col: str, rank_col: str) -> DataFrame:
    """Rank all groups by the row count in `size_col`, largest first. Ties share a rank and leave gaps.

    Only the distinct sizes are sorted in a single task, and n rows yield at most sqrt(2n) distinct group sizes.
    """
    preceding_window = Window.orderBy(F.desc(size_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = groups.groupBy(size_col).agg(F.count("*").alias("_groups"))
    ranks = ranks.select(
        size_col,
        (F.coalesce(F.sum("_groups").over(preceding_window), F.lit(0)) + 1).alias(
            rank_col
        ),
    )
    return groups.join(ranks, size_col).select(*groups.columns, rank_col)
