"""Readers for input tables, each stored as one Parquet file or folder in a common data directory."""

from pyspark.sql import DataFrame, SparkSession

from maskline import schemas

INPUT_PARTITIONS = "spark.maskline.inputPartitions"

# Response pages use the key that they are shuffled by downstream anyway.
_REPARTITION_KEYS = {
    "raw_records": ["seq"],
    "typed_records": ["seq"],
    "api_responses": ["run_id", "page_no"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, declared: bool = True
) -> DataFrame:
    """Read table `name` with its declared schema, or infer the schema from its files if `declared` is False."""
    reader = spark.read.schema(schemas.TABLE_SCHEMAS[name]) if declared else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_records(
    spark: SparkSession, data_dir: str, name: str, declared: bool = True
) -> DataFrame:
    """Read a table of records or response pages, optionally repartitioned for compute-heavy processing.

    Spark cannot split a single row group across tasks. For such input, set `spark.maskline.inputPartitions`
    in the session config to repartition the rows into that many partitions first.
    """
    df = read_table(spark, data_dir, name, declared)
    num_partitions = spark.conf.get(INPUT_PARTITIONS, None)
    return (
        df.repartition(int(num_partitions), *_REPARTITION_KEYS[name])
        if num_partitions
        else df
    )
