"""Streaming detection of bursts: intervals in which the source repeatedly sends the same email address.

Each micro-batch is pre-aggregated into intervals, so even a hot key such as a placeholder address emits few rows.
A streaming aggregation stores the intervals from all batches by email. For the emails in the current batch, these
are merged into bursts, and only changed bursts are written.

State is kept out of Python: `applyInPandasWithState` buffers a pandas DataFrame for every key in a task until it has
enough output to flush, and most emails never produce any.
"""

import sys
from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from maskline.sources.store import Store
from maskline.streaming.plumbing import start_store_sink

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Timestamps are in epoch microseconds.
_INTERVAL_SCHEMA = "email string, first_at bigint, last_at bigint, record_count bigint"
_BURST_COLUMNS = ["email", "first_at", "last_at", "record_count"]
_BURST_KEY = ["email", "first_at"]
_BATCHES_PER_CHUNK = 10


def start_resend_bursts(
    typed: DataFrame,
    location: str,
    checkpoint: str,
    gap: timedelta = timedelta(minutes=30),
    min_records: int = 3,
) -> list[StreamingQuery]:
    """Track bursts of at least `min_records` records with the same email, each within `gap` of the previous one.

    Read the results with `read_bursts`. A late record can merge two bursts. Emails are stored unmasked.
    """
    gap_micros = gap // timedelta(microseconds=1)
    batch_intervals = _build_batch_intervals(typed, gap_micros).withColumn(
        "batch_time", F.current_timestamp()
    )
    email_state = batch_intervals.groupBy("email").agg(
        F.sum("record_count").alias("records"),
        F.collect_list(
            F.struct("first_at", "last_at", "record_count", "batch_time")
        ).alias("spells"),
    )
    candidates = email_state.where(F.col("records") >= min_records).select(
        "email", F.inline("spells")
    )
    intervals = candidates.select(
        *_BURST_COLUMNS, (F.col("batch_time") == F.current_timestamp()).alias("is_new")
    )

    def upsert_bursts(batch_df: DataFrame, store: Store) -> None:
        timestamps = {
            name: F.timestamp_micros(name) for name in ("first_at", "last_at")
        }
        store.upsert(
            "bursts",
            _compute_burst_updates(batch_df, gap_micros, min_records).withColumns(
                timestamps
            ),
            key=_BURST_KEY,
        )

    return [start_store_sink(intervals, "update", location, checkpoint, upsert_bursts)]


def read_bursts(store: Store) -> DataFrame:
    """Return the current bursts, excluding the tombstones (count 0) left by bursts that were merged into another."""
    return store.read("bursts").where(F.col("record_count") > 0)


def _build_batch_intervals(typed: DataFrame, gap: int) -> DataFrame:
    """Merge records into intervals within, then across partitions, so state does not grow with the partition count."""
    event_time = F.unix_micros("fetched_at")
    events = (
        typed.select(F.lower("email"), event_time, event_time, F.lit(1).cast("long"))
        .toDF(*_BURST_COLUMNS)
        .dropna()
    )
    merge_fn = partial(_merge_partition_intervals, gap=gap)
    return (
        events.mapInArrow(merge_fn, _INTERVAL_SCHEMA)
        .repartition("email")
        .mapInArrow(merge_fn, _INTERVAL_SCHEMA)
    )


def _merge_partition_intervals(
    batches: Iterable[pa.RecordBatch], gap: int
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        intervals = pa.concat_batches(chunk)
        emails = intervals["email"].dictionary_encode()
        codes, starts, ends, counts = (
            column.to_numpy() for column in (emails.indices, *intervals.columns[1:])
        )
        # With starts and ends sorted independently, a gap can only occur between one end and the next start.
        start_order = np.lexsort([starts, codes])
        end_order = np.lexsort([ends, codes])
        codes = codes[start_order]
        starts = starts[start_order]
        ends = ends[end_order]
        counts = counts[start_order]
        offsets = np.flatnonzero(
            np.append(True, (np.diff(codes) != 0) | (starts[1:] - ends[:-1] > gap))
        )
        merged = (
            starts[offsets],
            np.maximum.reduceat(ends, offsets),
            np.add.reduceat(counts, offsets),
        )
        yield pa.record_batch(
            [emails.dictionary.take(codes[offsets]), *merged], _BURST_COLUMNS
        )


def _compute_burst_updates(
    intervals: DataFrame, gap: int, min_records: int
) -> DataFrame:
    """Return bursts created or extended by new intervals, plus tombstones (count 0) for those merged into another."""
    previous = _detect_bursts(intervals.where(~F.col("is_new")), gap, min_records).toDF(
        *_BURST_KEY, "earlier_last", "earlier_count"
    )
    joined = (
        _detect_bursts(intervals, gap, min_records)
        .join(previous, _BURST_KEY, "full")
        .fillna(0, ["record_count", "earlier_count"])
    )
    changed = joined.where(F.col("record_count") != F.col("earlier_count"))
    return changed.withColumn("last_at", F.coalesce("last_at", "earlier_last")).select(
        *_BURST_COLUMNS
    )


def _detect_bursts(intervals: DataFrame, gap: int, min_records: int) -> DataFrame:
    window = Window.partitionBy("email").orderBy("first_at")
    idle_time = F.col("first_at") - F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = intervals.withColumn("pause", idle_time).withColumn(
        "burst", F.count_if(F.col("pause") > gap).over(window)
    )
    sessions = sessionized.groupBy("email", "burst").agg(
        F.min("first_at"), F.max("last_at"), F.sum("record_count")
    )
    return (
        sessions.drop("burst")
        .toDF(*_BURST_COLUMNS)
        .where(F.col("record_count") >= min_records)
    )
