"""Read JSON Lines files from a landing folder partitioned by `fetch_day=YYYY-MM-DD`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sort key for lines: day, then file, then position within the file.
LINE_ORDER = ("fetch_day", "file", "block_start", "line_order")


def read_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read non-blank lines as `record`, with the `LINE_ORDER` columns. `fetch_day` is null for unpartitioned input.

    Lines are read as text and validated against the record schema during decoding. Spark's JSON reader would
    drop unknown keys, coerce numbers to strings and treat a missing key as null.
    """
    lines = spark.read.text(landing_dir, lineSep="\n")
    fetch_day = F.col("fetch_day") if "fetch_day" in lines.columns else F.lit(None)
    return lines.filter(F.btrim("value", F.lit(" \t\r")) != "").select(
        fetch_day.cast("date").alias("fetch_day"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("line_order"),
        F.col("value").alias("record"),
    )
