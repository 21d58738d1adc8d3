"""Small test corpora and helpers. All texts are synthetic."""

import zlib
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key keep position line slice text_hash own_hash n_dropped score predicted label size shard block a b start "
    "length ids lane rank host path case windows contaminated component_id draw token count odd.name"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu pe ra si to vu we"
) -> str:
    """Generate text from synthetic words with a skewed frequency distribution."""
    rng = Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


# Exceeds the size of one text batch.
VERY_LONG_TEXT = "\n".join(generate_text(seed, 25) for seed in range(1000, 19_000))
EDGE_CASE_ROWS = [
    (None, "a row without an id"),
    (-(2**63), None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, "İß ǅ 😀   漢字\x00 <|endoftext|> 12,5%"),
    *[(-5, generate_text(-5, 30))] * 2,
    (2**63 - 1, VERY_LONG_TEXT),
]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that expose column name collisions."""
    return (
        make_df(spark, rows, schema)
        .repartition(3)
        .select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))
    )


def drop_null_ids(rows: Iterable[tuple]) -> list[tuple]:
    return [row for row in rows if row[0] is not None]


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().sort_by(df.columns[0]).to_pylist()


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in ("documents", "embeddings"):
            connection.register(name, pq.read_table(Path(data_dir, f"{name}.parquet")))
        return sorted(connection.sql(sql).fetchall())
