"""Validation and normalization for emails, names and phone numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored at the start only, so trailing text is allowed.
EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+"

# Java 17's \p{Nd} predates the Kawi, Tangsa and Nag Mundari digits.
_NON_DIGIT_PATTERN = (
    r"[^0-9\p{Nd}\x{11F50}-\x{11F59}\x{16AC0}-\x{16AC9}\x{1E4F0}-\x{1E4F9}]+"
)


def is_email(text: Column) -> Column:
    """Check whether `text` starts with the pattern x@y.z. Null input returns false."""
    return text.isNotNull() & text.rlike(EMAIL_PATTERN)


def normalize_email(text: Column) -> Column:
    """Lowercase an email without trimming it, returning null if `text` is not an email."""
    return F.when(is_email(text), F.lower(text))


def email_provider(email: Column) -> Column:
    """Extract the email domain (the second @-delimited field), or null if there is no @."""
    return F.get(F.split(email, "@"), 1)


def capitalize(name: Column) -> Column:
    """Title-case the first character and lowercase the rest: 'mary ANN' becomes 'Mary ann'."""
    initial = F.substring(name, 1, 1)
    # Lowercase the full name before slicing, because the lowercase Greek sigma depends on the preceding letter.
    return F.concat(
        F.initcap(initial), F.substr(F.lower(name), F.length(F.lower(initial)) + 1)
    )


def digits(text: Column) -> Column:
    """Strip everything except Unicode decimal digits from `text`."""
    return F.regexp_replace(text, _NON_DIGIT_PATTERN, "")


def value_shape(text: Column) -> Column:
    """Return a value's format pattern: '9' for each ASCII digit and 'a' for each run of ASCII letters."""
    return F.regexp_replace(F.regexp_replace(text, "[A-Za-z]+", "a"), "[0-8]", "9")


def sha256_hex(text: Column) -> Column:
    """Return the SHA-256 digest of UTF-8 encoded `text` as lowercase hex."""
    return F.sha2(text, 256)
