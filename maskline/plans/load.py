"""The full load: validate, clean, deduplicate and mask records, and overwrite the persons table with them."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from maskline.operators import pages
from maskline.operators.decoding import decode_elements, decode_json, decode_typed
from maskline.operators.masking import to_person_rows
from maskline.operators.ordering import with_global_row_number
from maskline.operators.profiling import profile, build_profile_document
from maskline.operators.screening import (
    validate_and_mask,
    validation_count_aggregates,
    deduplicate_persons,
)
from maskline.operators.skew import join_null_safe
from maskline.operators.validation import NOT_OBJECT, VALID, is_valid
from maskline.session import run_concurrently
from maskline.sources.json_lines import LINE_ORDER, read_lines
from maskline.sources.rest import RetryPolicy
from maskline.sources.scratch import passing_table, stash
from maskline.sources.store import Store

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadSettings:
    """Output locations for a load, and the reference year for calculating ages.

    Rejected records are not masked, so read access to `quarantine` should be restricted. `rows_per_file` limits
    the size of the table's files; 0 means no limit.
    """

    table: str
    quarantine: str
    year: int = field(default_factory=lambda: datetime.now(timezone.utc).year)
    rows_per_file: int = 0

    def __post_init__(self):
        if f"{self.quarantine.rstrip('/')}/".startswith(f"{self.table.rstrip('/')}/"):
            raise ValueError(
                "The quarantine holds unmasked records and must lie outside the masked table"
            )


def load_responses(
    responses: DataFrame,
    settings: LoadSettings,
    load_id: str | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> Store:
    """Load the records from all successfully fetched pages in a response log."""
    return load(
        decode_elements(pages.explode_pages(responses, retry)),
        pages.ARRIVAL_ORDER,
        settings,
        load_id,
    )


def load_json_records(
    raw_df: DataFrame, settings: LoadSettings, load_id: str | None = None
) -> Store:
    """Load JSON strings from the `record` column, using `seq` as the arrival order."""
    return load(decode_json(raw_df), ["seq"], settings, load_id)


def load_typed_records(
    typed_df: DataFrame, settings: LoadSettings, load_id: str | None = None
) -> Store:
    """Load records from typed columns, using `seq` as the arrival order. A missing column raises `SchemaError`."""
    return load(decode_typed(typed_df), ["seq"], settings, load_id)


def load_json_files(
    spark: SparkSession,
    landing_dir: str,
    settings: LoadSettings,
    load_id: str | None = None,
) -> Store:
    """Load a landing directory of JSON Lines files, and write per-day line counts by outcome to `daily_counts`."""
    return load(
        decode_json(read_lines(spark, landing_dir)),
        LINE_ORDER,
        settings,
        load_id,
        daily_counts=_compute_daily_counts,
    )


def load(
    decoded_df: DataFrame,
    order_cols: Sequence[str],
    settings: LoadSettings,
    load_id: str | None = None,
    **summary_builders: Callable[[DataFrame, DataFrame], DataFrame],
) -> Store:
    """Process `decoded_df` and overwrite the persons table and the quarantine with the results.

    The returned store holds the table `persons` and the documents `profile` and `stage_counts`, committed
    together, and one table per entry in `summary_builders`. Each builder receives the validated records
    (including rejects) and the deduplicated persons.

    IDs are assigned in `order_cols` order, continuing from the highest ID the table has ever held. Repeating the
    last load's `load_id` is a no-op, which makes scheduler retries idempotent.
    """
    spark = decoded_df.sparkSession
    store = Store(spark, settings.table)
    quarantine = Store(spark, settings.quarantine)
    if load_id is not None and store.facts.get("load_id") == load_id:
        return store
    store.start_over()
    validation_metrics = Observation()
    write_metrics = Observation()

    def write_persons(persons_df: DataFrame) -> None:
        numbered_df = with_global_row_number(
            persons_df, order_cols, "id", last_id(store) + 1
        )
        observed_df = numbered_df.observe(
            write_metrics,
            F.count("age_group").alias("anonymized"),
            F.count("*").alias("stored"),
        )
        store.replace(
            "persons",
            to_person_rows(observed_df, ["id"]),
            maxRecordsPerFile=settings.rows_per_file,
        )

    def write_valid_records(validated_df: DataFrame) -> None:
        persons_df = stash(
            deduplicate_persons(validated_df, order_cols).drop("identity")
        )
        run_concurrently(
            spark,
            lambda: write_persons(persons_df),
            lambda: store.replace_document(
                "profile", build_profile_document(profile(persons_df))
            ),
            lambda: [
                store.replace(name, builder(validated_df, persons_df))
                for name, builder in summary_builders.items()
            ],
        )

    def write_rejected_records(validated_df: DataFrame) -> None:
        quarantine.replace(
            "rejects",
            validated_df.filter(~is_valid()).select(*order_cols, "verdict", "record"),
        )

    # Valid and rejected records are read from the same temporary table, so each record is parsed only once.
    with passing_table(
        validate_and_mask(decoded_df, settings.year, order_cols).observe(
            validation_metrics, *validation_count_aggregates()
        )
    ) as validated_df:
        run_concurrently(
            spark,
            partial(write_valid_records, validated_df),
            partial(write_rejected_records, validated_df),
        )
    stored_count = write_metrics.get["stored"]
    cleaned_count = validation_metrics.get["cleaned"]
    counts = {
        **validation_metrics.get,
        "duplicate": cleaned_count - stored_count,
        "unique": stored_count,
        **write_metrics.get,
    }
    store.replace_document("stage_counts", counts)
    quarantine.commit()
    store.commit(last_id=last_id(store) + stored_count, load_id=load_id)
    logger.info(
        "Loaded %s, removing %d duplicates: %s",
        settings.table,
        counts["duplicate"],
        counts,
    )
    return store


def bootstrap_persons_table(persons_df: DataFrame, table_path: str) -> Store:
    """Initialize the persons table from existing masked rows, preserving their IDs."""
    store = Store(persons_df.sparkSession, table_path)
    write_metrics = Observation()
    store.start_over()
    store.replace(
        "persons", persons_df.observe(write_metrics, F.max("id").alias("greatest"))
    )
    store.commit(
        last_id=max(write_metrics.get["greatest"] or 0, last_id(store)), load_id=None
    )
    return store


def read_persons(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the persons table from the store at `table_path`, falling back to plain Parquet."""
    store = Store(spark, table_path)
    if store.commit_no or store.has_folder("persons"):
        return store.read("persons")
    return spark.read.parquet(table_path)


def read_stage_counts(store: Store) -> DataFrame:
    """Return the record count for each `stage` of the stored load."""
    counts_df = store.spark.read.json(store.folders("stage_counts"), multiLine=True)
    return counts_df.unpivot([], None, "stage", "record_count")


def last_id(store: Store) -> int:
    """Return the highest ID the store's table has ever held, or 0 if there is none."""
    return store.facts.get("last_id", 0)


def _compute_daily_counts(validated_df: DataFrame, people: DataFrame) -> DataFrame:
    verdict = F.col("verdict")
    line_counts_df = validated_df.groupBy("fetch_day").agg(
        F.count("*").alias("line_count"),
        F.count_if(verdict == NOT_OBJECT).alias("corrupt_count"),
        F.count_if(~verdict.isin(NOT_OBJECT, VALID)).alias("rejected_count"),
        F.count_if(verdict == VALID).alias("usable_count"),
    )
    daily_counts_df = join_null_safe(
        line_counts_df, people.groupBy("fetch_day").count(), ["fetch_day"]
    )
    stored_count = F.coalesce("count", F.lit(0))
    count_exprs = {
        "duplicate_count": F.col("usable_count") - stored_count,
        "stored_count": stored_count,
    }
    return daily_counts_df.withColumns(count_exprs).drop("usable_count", "count")
