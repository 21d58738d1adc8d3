"""Column expressions on single values. All emails, names and phone numbers are made up for the tests."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from maskline.functions import ages, counts, text, times
from tests.builders import make_df


@pytest.fixture
def applied(spark):
    """Return a helper that applies a column function and maps each input value to its result."""

    def apply(column_fn, values, value_type="string"):
        values = list(values)
        result_df = make_df(
            spark, [(value,) for value in values], f"value {value_type}"
        ).select(column_fn(F.col("value")))
        return dict(zip(values, result_df.toArrow()[0].to_pylist()))

    return apply


def test_is_email_requires_only_prefix_match(applied):
    valid = [
        "test@example.com",
        "a@b.c",
        "a@b.c@d",
        "a b@c d.e f",
        "a@..c",
        "\na@b.c\n",
    ]
    invalid = ["invalid-email", "@a@b.c", "a@b@c.d", "a@b.", "a@.c", "a@b", "", None]
    assert applied(text.is_email, valid + invalid) == dict.fromkeys(
        valid, True
    ) | dict.fromkeys(invalid, False)


def test_email_provider_is_segment_after_first_at_sign(applied):
    expected = {"a@B.c": "B.c", "a@b.c@d": "b.c", "a@": "", "nobody": None, None: None}
    assert applied(text.email_provider, expected) == expected


def test_is_birthday_requires_valid_date_with_optional_padding(applied):
    valid = [
        "2021-01-01",
        "2021-1-1",
        "2021-01- 5",
        "2020-02-29",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
    ]
    out_of_range = [
        "2021-02-30",
        "1900-02-29",
        "0000-01-01",
        "2021-13-01",
        "2021-01- 0",
    ]
    malformed = [
        "invalid-date",
        "21-01-01",
        "2021",
        "2021-001-01",
        "2021- 1-01",
        "2021-01-01T00:00",
        "٢٠٢١-01-01",
    ]
    invalid = [*out_of_range, *malformed, " 2021-01-01", "2021-01-01\n", "", None]
    assert applied(ages.is_birthday, valid + invalid) == dict.fromkeys(
        valid, True
    ) | dict.fromkeys(invalid, False)


def test_capitalize_uses_full_unicode_case_mapping(applied):
    names = ["mary ANN", "anne-MARIE", " bob", "o'NEIL", ""]
    names += ["éLISE", "ßeta", "ǆO", "İRİS", "ΟΔΟΣ", "ΑΣ", "Σ", "ﬁX", "𐐨𐐀"]
    assert applied(text.capitalize, [*names, None]) == {
        name: name.capitalize() for name in names
    } | {None: None}


def test_phone_normalization_keeps_unicode_digits(applied):
    expected = {
        "+49 (30) 12-3": "4930123",
        "٣4": "٣4",
        "１x２": "１２",
        "²½": "",
        "\U00011f50": "\U00011f50",
        None: None,
    }
    assert applied(text.digits, expected) == expected


def test_value_shape_masks_ascii_digits_and_letters(applied):
    expected = {"1984-7-02T10": "9999-9-99a99", "AB cd٣é": "a a٣é", "": ""}
    assert applied(text.value_shape, expected) == expected


def test_age_group_uses_birth_year_only_and_floors_negative_ages(applied):
    expected = {
        "1990-01-01": "[30-39]",
        "1965-12-31": "[60-69]",
        "1966-01-01": "[50-59]",
        "2020-06-01": "[0-9]",
        "1925-01-01": "[100-109]",
        "2026-01-01": "[-10--1]",
        "unknown": None,
    }
    assert (
        applied(lambda birthday: ages.age_group(birthday, 2025), expected) == expected
    )
    five_year_bands = {"1990-01-01": "[35-39]", "2026-01-01": "[-5--1]"}
    assert (
        applied(lambda birthday: ages.age_group(birthday, 2025, 5), five_year_bands)
        == five_year_bands
    )


def test_two_character_and_full_parsing_of_band_lower_bound(applied):
    labels = ["[0-9]", "[60-69]", "[100-109]", "[-10--1]", "[65+]", "", None]
    assert list(applied(ages.two_character_start, labels).values()) == [
        0,
        60,
        10,
        -1,
        65,
        0,
        None,
    ]
    assert list(applied(ages.band_start, labels).values()) == [
        0,
        60,
        100,
        -10,
        None,
        None,
        None,
    ]


def test_is_decade_label_requires_canonical_format(applied):
    valid = ["[0-9]", "[-10--1]", "[630-639]"]
    invalid = [
        "[00-09]",
        "[-0-9]",
        "[35-44]",
        "[30-40]",
        "[30-39]\n",
        "30-39",
        "[1000000000-1000000009]",
        None,
    ]
    assert applied(ages.is_decade_label, valid + invalid) == dict.fromkeys(
        valid, True
    ) | dict.fromkeys(invalid, False)


def test_percentage_rounds_half_up(applied):
    expected = {
        (201, 20_000): 1.01,
        (1, 3): 33.33,
        (2, 3): 66.67,
        (0, 5): 0.0,
        (10**12, 10**13): 10.0,
        (0, 0): None,
    }
    assert (
        applied(
            lambda pair: counts.percentage(pair[0], pair[1]), expected, "array<bigint>"
        )
        == expected
    )


def test_timestamps_truncate_to_utc_day_and_hour(applied):
    post_epoch, pre_epoch = (
        datetime(year, 12, 31, 23, 59, 59, 999_999, timezone.utc)
        for year in (2024, 1969)
    )
    assert applied(times.utc_day, [post_epoch, pre_epoch], "timestamp") == {
        post_epoch: date(2024, 12, 31),
        pre_epoch: date(1969, 12, 31),
    }
    hours = {
        timestamp: timestamp.replace(minute=0, second=0, microsecond=0)
        for timestamp in (post_epoch, pre_epoch)
    }
    assert applied(times.utc_hour, hours, "timestamp") == hours
