"""Streaming ingestion and data quality monitoring for JSON records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from maskline.functions.times import utc_hour
from maskline.operators.decoding import decode_json
from maskline.operators.masking import to_person_rows
from maskline.operators.screening import validate_and_mask
from maskline.operators.validation import is_valid, validate_for_load
from maskline.plans.load import LoadSettings
from maskline.schemas import ATTRIBUTES, PERSONS_SCHEMA
from maskline.session import run_concurrently
from maskline.sources.files import SharedPath
from maskline.sources.store import Store
from maskline.streaming.feeds import read_parquet_stream
from maskline.streaming.plumbing import deduplicate_stream, start_store_sink


def start_load(
    raw: DataFrame, settings: LoadSettings, checkpoint: str
) -> list[StreamingQuery]:
    """Append one masked row per identity to the `persons` table, no matter how late its duplicates arrive.

    The first query parses each record once, quarantines invalid records, and stages the identities and attributes
    of valid ones in the `checkpoint` folder. The second query deduplicates the staged rows across all batches.
    """
    spark = raw.sparkSession
    staging_dir = f"{checkpoint}/usable"
    _create_table_if_missing(spark, settings.table)
    validated_df = validate_and_mask(
        decode_json(raw), settings.year, ["seq", "fetched_at"]
    )
    staging_schema = validated_df.select("identity", *ATTRIBUTES).schema

    def split_batch(batch_df: DataFrame, quarantine: Store) -> None:
        # A batch replayed after a restart is staged twice, which is safe because the second query deduplicates.
        run_concurrently(
            quarantine.spark,
            lambda: batch_df.filter(is_valid())
            .select(*staging_schema.names)
            .write.parquet(staging_dir, mode="append"),
            lambda: quarantine.append(
                "rejects", batch_df.filter(~is_valid()).drop(*staging_schema.names)
            ),
        )

    SharedPath(spark, staging_dir).make_folder()
    validation_query = start_store_sink(
        validated_df,
        "append",
        settings.quarantine,
        f"{checkpoint}/screening",
        split_batch,
    )
    persons = deduplicate_stream(
        read_parquet_stream(spark, staging_dir, staging_schema)
    ).drop("identity")

    def append_persons(batch_df: DataFrame, store: Store) -> None:
        store.append("persons", to_person_rows(batch_df))

    return [
        validation_query,
        start_store_sink(
            persons, "update", settings.table, f"{checkpoint}/persons", append_persons
        ),
    ]


def read_load_rejects(spark: SparkSession, settings: LoadSettings) -> DataFrame:
    """Return the records that `start_load` has rejected so far, with their `verdict`."""
    return Store(spark, settings.quarantine).read("rejects")


def start_validation_counts(
    raw: DataFrame, location: str, checkpoint: str
) -> list[StreamingQuery]:
    """Maintain record counts per UTC hour and verdict in `counts`. Append invalid records, unmasked, to `rejects`."""
    validated_df = validate_for_load(decode_json(raw))
    results = validated_df.select(
        "seq",
        "fetched_at",
        "verdict",
        F.when(~is_valid(), F.col("record")).alias("record"),
    )

    def update_counts(batch_df: DataFrame, store: Store) -> None:
        hour = utc_hour(F.col("fetched_at")).alias("hour_start")
        counts = batch_df.select(hour, "verdict", F.lit(1).alias("record_count"))
        if "counts" in store:
            counts = counts.unionByName(store.read("counts"))
        counts = counts.groupBy("hour_start", "verdict").agg(
            F.sum("record_count").alias("record_count")
        )
        run_concurrently(
            store.spark,
            lambda: store.replace("counts", counts),
            lambda: store.append("rejects", batch_df.filter(~is_valid())),
        )

    return [start_store_sink(results, "append", location, checkpoint, update_counts)]


def _create_table_if_missing(spark: SparkSession, location: str) -> None:
    """Create an empty `persons` table if missing, so that reads succeed before the first valid record arrives."""
    store = Store(spark, location)
    if "persons" not in store:
        store.replace(
            "persons", spark.createDataFrame([], PERSONS_SCHEMA).limit(0).drop("id")
        )
        store.commit()
