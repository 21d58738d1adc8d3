"""Compute and save usage reports and data profiles."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskline.functions.counts import remaining_percentage
from maskline.functions.times import utc_day
from maskline.operators import report
from maskline.operators.decoding import decode_json
from maskline.operators.profiling import profile, build_profile_document
from maskline.operators.report import Questions
from maskline.operators.screening import validate_and_mask
from maskline.operators.validation import is_valid
from maskline.plans.load import read_persons
from maskline.session import run_concurrently
from maskline.sources.files import SharedPath
from maskline.sources.scratch import stash
from maskline.sources.store import Store

_RUN_FOLDER_FORMAT = "run-%Y%m%dT%H%M%S.%fZ"


def run_report(
    spark: SparkSession,
    table: str,
    output: str,
    config: Questions = Questions(),
    run_at: datetime | None = None,
) -> Store:
    """Run `save_report` on the persons table stored at `table`."""
    return save_report(read_persons(spark, table), output, config, run_at)


def save_report(
    persons: DataFrame,
    output: str,
    config: Questions = Questions(),
    run_at: datetime | None = None,
) -> Store:
    """Compute the report from any DataFrame of masked rows and save it in a UTC-timestamped folder under `output`.

    Earlier reports are preserved. Passing the `run_at` of an earlier run overwrites only that report.
    """
    store = get_saved_report(
        persons.sparkSession, output, run_at or datetime.now(timezone.utc)
    )
    write_report_tables(store, report.compute_report(persons, config))
    store.commit()
    return store


def write_report_tables(store: Store, metrics: DataFrame) -> None:
    """Write the `summary`, `top_countries` and `age_distribution` tables. The caller must commit."""
    metrics = stash(metrics)
    remaining = remaining_percentage(F.col("germany_gmail_percentage"))
    run_concurrently(
        store.spark,
        lambda: store.replace(
            "summary",
            report.summary(metrics).withColumn("remaining_percentage", remaining),
        ),
        lambda: store.replace(
            "top_countries", report.explode_report_list(metrics, "top_countries")
        ),
        lambda: store.replace(
            "age_distribution", report.explode_report_list(metrics, "age_bands")
        ),
    )


def get_saved_report(spark: SparkSession, output: str, run_at: datetime) -> Store:
    """Return the store for the report run at `run_at`."""
    return Store(
        spark,
        f"{output}/{run_at.astimezone(timezone.utc).strftime(_RUN_FOLDER_FORMAT)}",
    )


def list_report_runs(spark: SparkSession, output: str) -> list[datetime]:
    """Return the run timestamps of all committed reports in `output`, oldest first."""
    run_folders = [
        name
        for name in SharedPath(spark, output).child_names()
        if name.startswith("run-")
    ]
    timestamps = [
        datetime.strptime(name, _RUN_FOLDER_FORMAT).replace(tzinfo=timezone.utc)
        for name in run_folders
    ]
    return [
        run_at
        for run_at in timestamps
        if get_saved_report(spark, output, run_at).commit_no
    ]


def backfill_daily_reports(
    raw: DataFrame,
    output: str,
    year: int,
    config: Questions = Questions(),
    days: Sequence[date] = (),
) -> DataFrame:
    """Treat each UTC day's JSON records as a full load and save its report. Returns all saved reports.

    All days are computed in one pass. Reports are upserted by day, leaving other days unchanged. Pass `days` to
    restrict the backfill to those dates.
    """
    dated = raw.withColumn("fetch_day", utc_day(F.col("fetched_at")))
    if days:
        first_day, last_day = (
            datetime.combine(day, time(), timezone.utc)
            for day in (min(days), max(days))
        )
        # Filter on the raw timestamp so that predicate pushdown can skip files.
        in_range = F.col("fetched_at").between(first_day, last_day + timedelta(days=1))
        dated = dated.filter(in_range & F.col("fetch_day").isin(*days))
    validated = validate_and_mask(decode_json(dated), year, ["fetch_day"])
    # Keep rejects with a weight of 0 so that days without valid records still appear in the result.
    weighted = validated.withColumn("people", is_valid().cast("int"))
    segments = report.build_usage_segments(
        weighted, config, ["fetch_day", "identity", "people"]
    ).distinct()
    metrics = report.compute_report_from_counts(segments, config, ["fetch_day"])

    store = Store(raw.sparkSession, output)
    store.upsert(
        "reports",
        report.summary(metrics, ["fetch_day"]),
        key=["fetch_day"],
        partition_by=["fetch_day"],
    )
    store.commit()
    return store.read("reports")


def save_profile(persons: DataFrame, output: str) -> DataFrame:
    """Write the table's profile as the JSON document `profile` in `output`, and return its rows."""
    profile_rows = stash(profile(persons))
    store = Store(persons.sparkSession, output)
    store.replace_document("profile", build_profile_document(profile_rows))
    store.commit()
    return profile_rows
