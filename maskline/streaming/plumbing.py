"""Shared streaming utilities: starting and draining queries, an exactly-once sink, and deduplication."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from maskline.session import session_settings
from maskline.sources.scratch import stash
from maskline.sources.store import Store

# State is unbounded without watermarks, so use RocksDB to keep it on disk instead of the heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_store_sink(
    df: DataFrame,
    output_mode: str,
    location: str,
    checkpoint: str,
    apply_batch: Callable[[DataFrame, Store], None],
) -> StreamingQuery:
    """Start a query that uses `apply_batch` to update the store at `location` exactly once per micro-batch.

    The batch id is committed with the changes, so an already committed batch is skipped if replayed after a restart.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        store = Store(spark, location)
        if store.facts.get("query_id", query_id) != query_id:
            raise ValueError(
                f"{location} was filled by a stream with another checkpoint"
            )
        # Stateful operators must run once per batch, even if the batch is skipped or read multiple times.
        batch_df = stash(batch_df)
        if batch_id > store.facts.get("batch_no", -1):
            with session_settings(spark, {"spark.sql.adaptive.enabled": "true"}):
                apply_batch(batch_df, store)
            store.commit(query_id=query_id, batch_no=batch_id)

    return _start_query(
        df.sparkSession,
        df.writeStream.outputMode(output_mode).foreachBatch(commit_batch),
        checkpoint,
    )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires the 'update' output mode.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an aggregation combines them map-side.
    A row is new if its earliest and latest batch timestamps are equal.
    """
    timestamped_df = df.withColumn("_batch_time", F.current_timestamp())
    distinct_df = timestamped_df.groupBy(*df.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return distinct_df.filter("_is_new").drop("_is_new")


def drain(queries: Sequence[StreamingQuery]) -> None:
    """Process all available input, then stop the queries."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> StreamingQuery:
    """Start a query with defaults for any unset state store options. The query retains the config it started with."""
    defaults = {
        key: value
        for key, value in _STATE_STORE_CONFIG.items()
        if spark.conf.get(key, None) is None
    }
    with session_settings(spark, defaults):
        return writer.option("checkpointLocation", checkpoint).start()
