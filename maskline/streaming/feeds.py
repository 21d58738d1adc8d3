"""Input sources for the streaming jobs."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from maskline.operators.sizing import estimate_shuffle_tasks
from maskline.session import session_settings
from maskline.sources.scratch import passing_folder
from maskline.streaming.plumbing import drain


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read existing and newly arriving Parquet files in `folder` as a stream with the given schema."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def replay(df: DataFrame, folder: str, num_batches: int = 3) -> DataFrame:
    """Write a static DataFrame to `folder`, which must not exist yet, and stream it back in several micro-batches."""
    spark = df.sparkSession
    # Each batch should have enough files for several tasks. Skip the shuffle if the input already has enough.
    min_files = num_batches * math.ceil(spark.sparkContext.defaultParallelism / 2)
    (
        df if len(df.inputFiles()) >= min_files else df.repartition(min_files)
    ).write.parquet(folder)
    num_files = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    return read_parquet_stream(
        spark, folder, df.schema, math.ceil(num_files / num_batches)
    )


def replay_table(
    df: DataFrame, start_job: Callable[[DataFrame], Sequence[StreamingQuery]]
) -> None:
    """Replay `df` through a streaming job until all rows are processed, then delete the temporary copy."""
    with passing_folder(df.sparkSession, "replay") as folder:
        stream_df = replay(df, folder)
        # Every state partition writes files in every batch, and AQE cannot coalesce these partitions.
        with session_settings(
            df.sparkSession,
            {"spark.sql.shuffle.partitions": str(estimate_shuffle_tasks(df))},
        ):
            queries = start_job(stream_df)
        drain(queries)
