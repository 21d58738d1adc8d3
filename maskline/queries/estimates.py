"""Approximate queries based on sketches and samples."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskline.estimates import emails, fields, sampling
from maskline.functions.ages import parse_birth_date
from maskline.functions.text import digits
from maskline.queries.defaults import MID_MONTH, REPORT_CONFIG, YEAR
from maskline.sources.scratch import allocate_scratch_folder
from maskline.sources.tables import read_table


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct emails, phones, last names and cities per country."""
    field_exprs = {
        "email": F.lower("email"),
        "phone": digits(F.col("phone")),
        "lastname": F.lower("lastname"),
        "city": F.col("address.city"),
    }
    typed_records = read_table(spark, data_dir, "typed_records").withColumn(
        "country", F.col("address.country")
    )
    return fields.estimate_distinct_counts(typed_records, "country", field_exprs)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent emails, phones and birthdays, with estimated counts."""
    field_exprs = {
        "email": F.lower("email"),
        "phone": digits(F.col("phone")),
        "birthday": F.col("birthday"),
    }
    return fields.find_frequent_values(
        read_table(spark, data_dir, "typed_records"), field_exprs
    )


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate age deciles per country, in days as of the start of the year."""
    age_days = F.datediff(F.lit(date(YEAR, 1, 1)), parse_birth_date(F.col("birthday")))
    ages = read_table(spark, data_dir, "typed_records").select(
        "address.country", age_days.alias("age_days")
    )
    return fields.estimate_quantiles(ages, "country", "age_days", range(10, 100, 10))


def approx_emails_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and cumulative distinct email counts from stored daily sketches."""
    typed_records = read_table(spark, data_dir, "typed_records")
    return emails.estimate_distinct_emails(
        emails.save_daily_sketches(
            typed_records, allocate_scratch_folder(spark, "email-sketches")
        )
    )


def approx_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records from mid-month onward whose email may have been seen before then, using a stored Bloom filter."""
    typed_records = read_table(spark, data_dir, "typed_records")
    is_historical = F.col("fetched_at") < MID_MONTH
    bloom_filter = emails.save_email_bloom_filter(
        typed_records.filter(is_historical),
        allocate_scratch_folder(spark, "email-filter"),
    )
    return emails.flag_seen_emails(typed_records.filter(~is_historical), bloom_filter)


def sampled_usage_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the report's counts from a stored 10% sample of the persons table, with margins of error."""
    sample = sampling.save_sample(
        read_table(spark, data_dir, "persons"), allocate_scratch_folder(spark, "sample")
    )
    return sampling.estimate_usage(sample, REPORT_CONFIG)
