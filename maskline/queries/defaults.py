"""Default settings for the predefined queries."""

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from maskline.operators.decoding import decode_json
from maskline.operators.report import Questions
from maskline.plans.load import LoadSettings
from maskline.sources.database import Database, create_embedded_database
from maskline.sources.scratch import allocate_scratch_folder
from maskline.sources.tables import read_records

YEAR = 2025
REPORT_CONFIG = Questions(provider="gmail.example")

# Placeholder for a real secret; it provides no security.
DEMO_SECRET = "demo"

# Cutoff dates that split the month's fetches into historical and later batches.
MID_MONTH = datetime(2025, 3, 15, tzinfo=timezone.utc)
LAST_WEEK = datetime(2025, 3, 22, tzinfo=timezone.utc)

# Pairs labelled on or after this date are held out from training.
HOLDOUT_START = datetime(2025, 4, 5, tzinfo=timezone.utc)


def new_load_settings(spark: SparkSession, rows_per_file: int = 0) -> LoadSettings:
    """Create settings for loading into a new table."""
    return LoadSettings(
        allocate_scratch_folder(spark, "persons"),
        allocate_scratch_folder(spark, "quarantine"),
        YEAR,
        rows_per_file,
    )


def get_setting(
    spark: SparkSession, name: str, default: str | None = None
) -> str | None:
    """Return the session setting `spark.maskline.<name>`."""
    return spark.conf.get(f"spark.maskline.{name}", default)


def get_configured_database(spark: SparkSession) -> Database:
    """Build the config from `database.url`, `.table` and `.textType`, using an embedded database if no URL is set."""
    url = get_setting(spark, "database.url")
    return replace(
        Database(url) if url else create_embedded_database(spark),
        table=get_setting(spark, "database.table", Database.table),
        text_type=get_setting(spark, "database.textType", Database.text_type),
    )


def secret(spark: SparkSession) -> str:
    """The secret behind tokens and noise, from the session setting `spark.maskline.secret`."""
    return get_setting(spark, "secret", DEMO_SECRET)


def read_decoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the JSON records in `data_dir`."""
    return decode_json(read_records(spark, data_dir, "raw_records"))
