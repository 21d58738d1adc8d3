"""Birth date parsing and generalization into age bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day. Zero padding is optional for the month and day, and the day may be space-padded.
BIRTHDAY_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-(?:[0-9]{1,2}| [0-9])\z"


def parse_birth_date(birthday: Column) -> Column:
    """Parse `birthday` as a year-month-day date, returning null if it is invalid."""
    return F.when(
        birthday.rlike(BIRTHDAY_PATTERN),
        F.replace(birthday, F.lit(" "), F.lit("0")).try_cast("date"),
    )


def is_birthday(birthday: Column) -> Column:
    """Check whether `birthday` is a valid date, past or future. Null input returns false."""
    return parse_birth_date(birthday).isNotNull()


def age_group(birthday: Column, reference_year: int, width: int = 10) -> Column:
    """Return the age band, such as '[30-39]'. Age is `reference_year` minus the birth year and may be negative."""
    age = reference_year - F.year(parse_birth_date(birthday))
    lower = F.floor(age / width) * width
    return F.concat(
        F.lit("["),
        lower.cast("string"),
        F.lit("-"),
        (lower + width - 1).cast("string"),
        F.lit("]"),
    )


def band_start(label: Column) -> Column:
    """Extract the lower bound of an age band, returning null if `label` has no valid age band prefix."""
    return F.regexp_extract(label, r"^\[(-?[0-9]{1,9})-", 1).try_cast("int")


def two_character_start(label: Column) -> Column:
    """Parse the lower bound from the second and third characters only, as the usage report does by default.

    '[100-109]' parses as 10, so this misses centenarians. Use `band_start` for the actual bound.
    """
    lower = F.regexp_extract(F.substring(label, 2, 2), r"^-?[0-9]+", 0).try_cast("int")
    return F.when(label.isNotNull(), F.coalesce(lower, F.lit(0)))


def is_decade_label(label: Column) -> Column:
    """Check whether `label` is a ten-year band in the exact `age_group` format. Null input returns false."""
    bound_pattern = r"(0|-?[1-9][0-9]{0,8})"
    lower, upper = (
        F.regexp_extract(
            label, rf"^\[{bound_pattern}-{bound_pattern}\]\z", group
        ).try_cast("int")
        for group in (1, 2)
    )
    return F.coalesce((lower % 10 == 0) & (upper == lower + 9), F.lit(False))
