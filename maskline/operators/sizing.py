"""Partitioning and broadcast heuristics based on the optimizer's size estimates. These never affect results."""

from pyspark.sql import DataFrame

# Estimates are based on compressed file sizes, so the in-memory size is several times larger.
_ESTIMATED_BYTES_PER_TASK = 8 * 1024 * 1024


def estimate_shuffle_tasks(df: DataFrame) -> int:
    """Estimate the task count for `df`: one per core, and up to the session's shuffle partitions for large input."""
    spark = df.sparkSession
    required_tasks = _estimated_bytes(df) // _ESTIMATED_BYTES_PER_TASK
    return max(
        spark.sparkContext.defaultParallelism,
        min(required_tasks, get_max_shuffle_partitions(df)),
    )


def get_max_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate how many partitions `df` needs for each to fit in task memory. May exceed the session's setting."""
    return max(
        get_max_shuffle_partitions(df),
        _estimated_bytes(df) // _ESTIMATED_BYTES_PER_TASK,
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` is within the session's broadcast threshold and can be joined without a shuffle."""
    return (
        _estimated_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
