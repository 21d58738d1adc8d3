"""Queries that fetch records and run full and incremental loads."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskline.operators.report import REPORT_COLUMNS
from maskline.plans import (
    catalog,
    export,
    fetch,
    gate,
    incremental,
    load,
    repair,
    reporting,
)
from maskline.queries.defaults import (
    LAST_WEEK,
    MID_MONTH,
    REPORT_CONFIG,
    YEAR,
    get_configured_database,
    new_load_settings,
    get_setting,
)
from maskline.schemas import ATTRIBUTES
from maskline.sources import database
from maskline.sources.rest import HttpTransport
from maskline.sources.scratch import allocate_scratch_folder, stash
from maskline.sources.tables import read_records, read_table


def fetch_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each run's requests, land the pages by replaying logged attempts, and return each request's outcome."""
    source = fetch.create_replay_source(read_table(spark, data_dir, "api_responses"))
    landing = fetch.fetch(
        read_table(spark, data_dir, "fetch_runs"),
        source,
        allocate_scratch_folder(spark, "landing"),
    )
    return fetch.read_fetch_outcomes(landing)


def fetch_live_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each run from the endpoint configured in `source.url`, land the pages, and return the outcomes."""
    if not (url := get_setting(spark, "source.url")):
        raise ValueError("Set spark.maskline.source.url to the endpoint to fetch from.")
    landing_dir = get_setting(spark, "source.landing") or allocate_scratch_folder(
        spark, "landing"
    )
    landing = fetch.fetch(
        read_table(spark, data_dir, "fetch_runs"),
        fetch.create_live_source(HttpTransport(url)),
        landing_dir,
    )
    return fetch.read_fetch_outcomes(landing)


def ingest_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the API responses into a new masked persons table, and read it back."""
    return load.load_responses(
        read_records(spark, data_dir, "api_responses"), new_load_settings(spark)
    ).read("persons")


def ingest_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the API responses and return the record count for each load stage."""
    store = load.load_responses(
        read_records(spark, data_dir, "api_responses"), new_load_settings(spark)
    )
    return load.read_stage_counts(store)


def ingest_then_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the API responses, then compute and save the usage report from the stored table."""
    store = load.load_responses(
        read_records(spark, data_dir, "api_responses"), new_load_settings(spark)
    )
    report_store = reporting.run_report(
        spark, store.location, allocate_scratch_folder(spark, "reports"), REPORT_CONFIG
    )
    return report_store.read("summary").select(*REPORT_COLUMNS)


def ingest_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the typed records' source schema, load them into a new persons table, and read it back."""
    typed_records = read_records(spark, data_dir, "typed_records", declared=False)
    return load.load_typed_records(typed_records, new_load_settings(spark)).read(
        "persons"
    )


def refresh_persons_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh a stored copy of the persons table from the JSON records, continuing the ID sequence."""
    settings = new_load_settings(spark)
    load.bootstrap_persons_table(read_table(spark, data_dir, "persons"), settings.table)
    return load.load_json_records(
        read_records(spark, data_dir, "raw_records"), settings
    ).read("persons")


def incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON records in three batches by fetch time, appending only people not already stored."""
    raw = read_records(spark, data_dir, "raw_records")
    table_path = allocate_scratch_folder(spark, "persons")
    fetched_at = F.col("fetched_at")
    batch_filters = (
        fetched_at < MID_MONTH,
        (fetched_at >= MID_MONTH) & (fetched_at < LAST_WEEK),
        fetched_at >= LAST_WEEK,
    )
    for load_no, batch_filter in enumerate(batch_filters, start=1):
        store = incremental.append_new_people(
            raw.filter(batch_filter), table_path, YEAR, load_no
        )
    return store.read("persons").select("id", "load_no", "seq", *ATTRIBUTES)


def upsert_latest_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the typed records in two batches, keeping the latest masked row per email address."""
    typed_records = read_table(spark, data_dir, "typed_records")
    seq = F.col("seq")
    table_path = allocate_scratch_folder(spark, "current")
    median_seq = typed_records.agg(F.percentile_approx(seq, 0.5, 100)).first()[0]
    incremental.upsert_by_email(
        typed_records.filter(seq <= median_seq), table_path, YEAR, f"up to {median_seq}"
    )
    return incremental.upsert_by_email(
        typed_records.filter(seq > median_seq), table_path, YEAR, f"after {median_seq}"
    ).read("current")


def refresh_by_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a stored copy of the persons table with minimal deletes and inserts, and return the changed groups."""
    store = load.bootstrap_persons_table(
        read_table(spark, data_dir, "persons"),
        allocate_scratch_folder(spark, "persons"),
    )
    raw = read_records(spark, data_dir, "raw_records")
    return incremental.merge_refresh(raw, store.location, YEAR).read("changes")


def gated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each day's JSON records as a full load, keep the latest passing load, and return the daily decisions."""
    raw = read_records(spark, data_dir, "raw_records")
    return gate.refresh_with_quality_gate(
        raw, allocate_scratch_folder(spark, "persons"), YEAR
    ).read("decisions")


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON records, repair rejected birthdays in DD.MM.YYYY format, and return each reject's outcome."""
    raw = read_records(spark, data_dir, "raw_records")
    settings = new_load_settings(spark)
    incremental.append_new_people(raw, settings.table, YEAR, 1, settings.quarantine)
    return repair.replay_quarantine(
        spark, settings, [repair.DOTTED_BIRTHDAY_REPAIR], load_no=2
    ).read("fates")


def publish_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the persons table to the catalog, overwrite it from the typed records, and profile both versions.

    The settings `catalog.table` and `catalog.location` specify the table name and path. By default both are new.
    """
    table_name = get_setting(spark, "catalog.table", f"persons_{uuid.uuid4().hex[:12]}")
    location = get_setting(spark, "catalog.location") or allocate_scratch_folder(
        spark, "catalog"
    )

    def publish_and_profile(version: int, persons: DataFrame) -> DataFrame:
        catalog.publish_table(persons, table_name, location)
        return stash(
            catalog.describe_columns(spark.table(table_name)).select(
                F.lit(version).alias("edition"), "*"
            )
        )

    return publish_and_profile(1, read_table(spark, data_dir, "persons")).union(
        publish_and_profile(2, ingest_typed_records(spark, data_dir))
    )


def export_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the persons table partitioned by country and return the manifest."""
    export_store = export.export_by_country(
        read_table(spark, data_dir, "persons"), allocate_scratch_folder(spark, "export")
    )
    return export_store.read("manifest").drop("country_folder")


def store_in_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the persons table to the configured database, refresh it, and read it back."""
    persons = read_table(spark, data_dir, "persons")
    db_config = get_configured_database(spark)
    database.replace_rows(persons, db_config)
    database.replace_rows(persons, db_config)
    return database.read_rows(spark, db_config)


def report_from_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the persons table to the configured database, then compute and save the usage report from that copy."""
    db_config = get_configured_database(spark)
    output_dir = get_setting(spark, "reports") or allocate_scratch_folder(
        spark, "reports"
    )
    database.replace_rows(read_table(spark, data_dir, "persons"), db_config)
    report_store = reporting.save_report(
        database.read_rows(spark, db_config), output_dir, REPORT_CONFIG
    )
    return report_store.read("summary").select(*REPORT_COLUMNS)
