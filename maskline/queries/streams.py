"""Queries that run each streaming job to completion by replaying a table in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from maskline.operators.report import REPORT_COLUMNS
from maskline.queries.defaults import REPORT_CONFIG, new_load_settings
from maskline.schemas import ATTRIBUTES
from maskline.sources.scratch import allocate_scratch_folder
from maskline.sources.store import Store
from maskline.sources.tables import read_table
from maskline.streaming import bursts, ingest, masked_rows, monitors
from maskline.streaming.feeds import replay_table


def stream_ingest_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming load on the JSON records and return the resulting persons table."""
    settings = new_load_settings(spark)
    raw_records = read_table(spark, data_dir, "raw_records")
    replay_table(
        raw_records,
        lambda stream: ingest.start_load(
            stream, settings, allocate_scratch_folder(spark, "progress")
        ),
    )
    return Store(spark, settings.table).read("persons")


def stream_validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the streamed JSON records by hour and validation result."""
    return _run_stream_to_completion(
        ingest.start_validation_counts, read_table(spark, data_dir, "raw_records")
    ).read("counts")


def stream_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final usage report after all masked rows have been processed."""
    persons = read_table(spark, data_dir, "persons").select(
        "country", "age_group", "email_provider"
    )
    return (
        _run_stream_to_completion(
            masked_rows.start_usage_report, persons, REPORT_CONFIG
        )
        .read("summary")
        .select(*REPORT_COLUMNS)
    )


def stream_release_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the masked rows released under k-anonymity: each is buffered until five rows share its attributes."""
    persons = read_table(spark, data_dir, "persons").select("id", *ATTRIBUTES)
    return _run_stream_to_completion(masked_rows.start_release_gate, persons).read(
        "released"
    )


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch run's progress after the whole response log has been processed."""
    responses, runs = (
        read_table(spark, data_dir, name) for name in ("api_responses", "fetch_runs")
    )
    return _run_stream_to_completion(monitors.start_run_progress, responses, runs).read(
        "progress"
    )


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for one-hour sliding windows in which at least half of the API requests failed."""
    responses = read_table(spark, data_dir, "api_responses").drop("body")
    return _run_stream_to_completion(monitors.start_error_alerts, responses).read(
        "alerts"
    )


def stream_resend_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session windows in which the source repeatedly sent the same email address."""
    typed_records = read_table(spark, data_dir, "typed_records").select(
        "email", "fetched_at"
    )
    return bursts.read_bursts(
        _run_stream_to_completion(bursts.start_resend_bursts, typed_records)
    )


def _run_stream_to_completion(
    start_job: Callable[..., list[StreamingQuery]], source_df: DataFrame, *job_args
) -> Store:
    spark = source_df.sparkSession
    location = allocate_scratch_folder(spark, "live")
    replay_table(
        source_df,
        lambda stream: start_job(
            stream, *job_args, location, allocate_scratch_folder(spark, "progress")
        ),
    )
    return Store(spark, location)
