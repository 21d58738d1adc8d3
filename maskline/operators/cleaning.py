"""Standardize emails, names and phone numbers. Values are not trimmed, and nulls are preserved."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskline.functions.text import capitalize, digits
from maskline.operators.validation import is_valid, validate_for_load

CLEANERS = {
    "firstname": capitalize,
    "lastname": capitalize,
    "email": F.lower,
    "phone": digits,
}


def standardize(df: DataFrame) -> DataFrame:
    """Replace the four fields by their standard spelling. All other columns pass on unchanged."""
    return df.withColumns(
        {name: cleaner(F.col(name)) for name, cleaner in CLEANERS.items()}
    )


def filter_valid_records(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded records that are valid and can be cleaned, without modifying them."""
    return validate_for_load(decoded_df).filter(is_valid()).drop("verdict")


def clean(decoded_df: DataFrame) -> DataFrame:
    """Drop invalid records and standardize the rest."""
    return standardize(filter_valid_records(decoded_df))
