"""Queries that run a single load step over a whole table, to check each rule or transformation in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskline.operators import pages
from maskline.operators.cleaning import clean, standardize
from maskline.operators.decoding import decode_typed
from maskline.operators.duplicates import with_fingerprint
from maskline.operators.masking import Policy, Rule, apply_policy
from maskline.operators.ordering import with_global_row_number
from maskline.operators.screening import validate_and_mask, stage_counts
from maskline.operators.validation import (
    cleaning_failure_conditions,
    validation_failure_conditions,
)
from maskline.plans import reporting
from maskline.plans.load import bootstrap_persons_table, load_typed_records
from maskline.queries.defaults import (
    REPORT_CONFIG,
    YEAR,
    read_decoded_records,
    new_load_settings,
)
from maskline.schemas import SUPPRESSED_COLUMNS
from maskline.sources.scratch import allocate_scratch_folder
from maskline.sources.store import Store
from maskline.sources.tables import read_table, table_path


def planned_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each fetch run into page requests."""
    return pages.plan_requests(read_table(spark, data_dir, "fetch_runs"))


def lost_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned requests that did not succeed despite retries, with the failure reason."""
    outcomes = pages.get_request_outcomes(
        planned_requests(spark, data_dir), read_table(spark, data_dir, "api_responses")
    )
    return outcomes.filter(F.col("outcome") != "delivered").select(
        *pages.REQUEST_KEY, "outcome", "attempts"
    )


def records_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the elements of each delivered page by JSON type."""
    elements = pages.explode_pages(read_table(spark, data_dir, "api_responses"))
    return elements.groupBy(*pages.REQUEST_KEY, "json_type").agg(
        F.count("*").alias("record_count")
    )


def replaced_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed records, overwrite the result with the persons table, and read it back."""
    initial_load = load_typed_records(
        _read_typed_records(spark, data_dir), new_load_settings(spark)
    )
    return bootstrap_persons_table(
        read_table(spark, data_dir, "persons"), initial_load.location
    ).read("persons")


def table_written_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the persons table with at most 1,000 rows per file and read it back."""
    store = Store(spark, allocate_scratch_folder(spark, "persons"))
    store.replace(
        "persons", read_table(spark, data_dir, "persons"), maxRecordsPerFile=1000
    )
    store.commit()
    return store.read("persons")


def consecutive_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs, starting at 1, to the typed records in arrival order."""
    return with_global_row_number(
        _read_typed_records(spark, data_dir).select("seq"), ["seq"], "id"
    )


def saved_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a usage report, look it up by run timestamp, and read its top countries table."""
    output_dir = allocate_scratch_folder(spark, "reports")
    reporting.run_report(
        spark, table_path(data_dir, "persons"), output_dir, REPORT_CONFIG
    )
    return reporting.get_saved_report(
        spark, output_dir, reporting.list_report_runs(spark, output_dir)[-1]
    ).read("top_countries")


def records_with_required_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON records that have all required keys."""
    return _read_records_passing_rule(spark, data_dir, "missing_field").select("seq")


def records_with_valid_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON records that pass email validation."""
    return _read_records_passing_rule(spark, data_dir, "bad_email").select(
        "seq", "email"
    )


def records_with_valid_birthday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON records whose birthday is a valid date."""
    return _read_records_passing_rule(spark, data_dir, "bad_birthday").select(
        "seq", "birthday"
    )


def records_with_valid_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON records whose address has street, city and country keys."""
    return _read_records_passing_rule(spark, data_dir, "bad_address").select(
        "seq", "city", "country"
    )


def cleanable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON records whose names and phone (if present) are strings."""
    failure_conditions = cleaning_failure_conditions()
    records = read_decoded_records(spark, data_dir).filter(
        ~failure_conditions["bad_name"] & ~failure_conditions["bad_phone"]
    )
    return records.select("seq", "firstname", "lastname", "phone")


def flat_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the city and country from each typed record's address struct."""
    return decode_typed(_read_typed_records(spark, data_dir)).select(
        "seq", "city", "country"
    )


def standard_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each typed record's email."""
    return standardize(_read_typed_records(spark, data_dir)).select("seq", "email")


def standard_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capitalize each typed record's first and last name."""
    return standardize(_read_typed_records(spark, data_dir)).select(
        "seq", "firstname", "lastname"
    )


def standard_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip non-digit characters from each typed record's phone number."""
    return standardize(_read_typed_records(spark, data_dir)).select("seq", "phone")


def suppressed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 14 fully suppressed columns for each typed record."""
    return _mask_typed_records(
        spark, data_dir, **{name: Rule("suppress") for name in SUPPRESSED_COLUMNS}
    )


def masked_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the local part of each typed record's email."""
    return _mask_typed_records(spark, data_dir, email=Rule("masked_email"))


def email_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each typed record's email provider without normalizing it."""
    return _mask_typed_records(
        spark, data_dir, email_provider=Rule("provider", "email")
    )


def age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generalize each typed record's birthday to a 10-year age group."""
    return _mask_typed_records(
        spark, data_dir, age_group=Rule("age_band", "birthday", 10)
    )


def identity_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of record counts per identity in the cleaned JSON records."""
    identity_groups = with_fingerprint(
        clean(read_decoded_records(spark, data_dir))
    ).groupBy("identity")
    return (
        identity_groups.agg(F.count("*").alias("copies"))
        .groupBy("copies")
        .agg(F.count("*").alias("identity_count"))
    )


def typed_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load of the typed records and return one row with the record count at each stage."""
    return stage_counts(
        validate_and_mask(decode_typed(_read_typed_records(spark, data_dir)), YEAR, [])
    )


def _read_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "typed_records")


def _read_records_passing_rule(
    spark: SparkSession, data_dir: str, rule: str
) -> DataFrame:
    return read_decoded_records(spark, data_dir).filter(
        ~validation_failure_conditions()[rule]
    )


def _mask_typed_records(spark: SparkSession, data_dir: str, **rules: Rule) -> DataFrame:
    return apply_policy(
        _read_typed_records(spark, data_dir), Policy(rules, YEAR), ["seq"]
    )
