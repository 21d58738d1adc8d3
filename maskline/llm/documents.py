"""Input helpers for document operators: schema normalization, Arrow batching and size-bounded training samples."""

from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskline.operators.sizing import is_broadcastable
from maskline.sources.scratch import passing_table, materialize_as_parquet

Batches = Iterator[pa.RecordBatch]

# An operator's intermediate arrays are roughly 30 times the size of the input text batch.
MAX_BATCH_BYTES = 2 * 1024 * 1024
MAX_LABELS = 256


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, `text` and `extra_columns` from rows with an id, coercing `text` to non-null, valid UTF-8."""
    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    return valid_docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_columns
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow` to batches that exceed `MAX_BATCH_BYTES` by at most one row.

    This sets the Arrow batch size limit for the entire Spark session.
    """
    df.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", MAX_BATCH_BYTES
    )
    return df.mapInArrow(func, schema)


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is non-null and not in `excluded_docs`, preserving all columns.

    If the excluded ids fit within the session's broadcast threshold, no text is shuffled. Otherwise, a shuffle hash
    join avoids sorting it.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull()).select(
        F.struct("*").alias("row")
    )
    excluded_ids = materialize_as_parquet(excluded_docs.select("doc_id"))
    excluded_ids = (
        excluded_ids
        if is_broadcastable(excluded_ids)
        else excluded_ids.hint("shuffle_hash")
    )
    return valid_docs.join(
        excluded_ids, F.col("row.doc_id") == F.col("doc_id"), "left_anti"
    ).select("row.*")


def count_labels(labels: DataFrame) -> dict:
    """Count the rows per non-null `label`. Raise `ValueError` if there are more than `MAX_LABELS` distinct labels."""
    counts = dict(
        labels.dropna().groupBy("label").count().limit(MAX_LABELS + 1).collect()
    )
    if len(counts) > MAX_LABELS:
        raise ValueError(f"A model can tell at most {MAX_LABELS} labels apart.")
    return counts


def sample_texts(
    texts: DataFrame,
    max_documents: int,
    max_bytes: int,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Return a reproducible random sample of whole texts within both limits, with a 0-based sample index in `draw`.

    Given `labels` (`doc_id`, `label`), only labelled documents are sampled, roughly balanced by `label` as far as
    class sizes allow. Duplicate rows count once, and texts larger than a tenth of `max_bytes` are excluded.
    """
    keyed_texts = texts.select(
        "doc_id", "text", F.xxhash64("doc_id", "text").alias("key")
    )
    candidates = keyed_texts.select(
        "doc_id", "key", F.octet_length("text").alias("size")
    ).filter(F.col("size") <= max_bytes // 10)
    candidates = (
        candidates.withColumn("label", F.lit(0))
        if labels is None
        else candidates.join(labels.dropna(), "doc_id")
    )
    with passing_table(candidates.distinct().drop("doc_id")) as candidates:
        label_counts = count_labels(candidates)
        class_size = F.create_map(
            *(F.lit(part) for entry in label_counts.items() for part in entry)
        )[F.col("label")]
        # Estimate each candidate's rank within its label from its hash, so most can be filtered out before sorting.
        approx_rank = (
            F.shiftrightunsigned("key", 1)
            / 2.0**63
            * (class_size if label_counts else 0)
        )
        selected = (
            candidates.filter(approx_rank < 2 * max_documents + 100)
            .orderBy(approx_rank, *candidates.columns)
            .limit(max_documents)
            .toArrow()
        )
    num_within_budget = sum(
        total_bytes <= max_bytes
        for total_bytes in accumulate(selected["size"].to_pylist())
    )
    selected = (
        selected.slice(0, num_within_budget)
        .drop_columns("size")
        .append_column("draw", pa.array(range(num_within_budget), pa.int32()))
    )
    selected_df = texts.sparkSession.createDataFrame(selected)
    sample = keyed_texts.join(F.broadcast(selected_df), "key").drop("key")
    return sample.groupBy(*sample.drop("draw").columns).agg(F.min("draw").alias("draw"))
