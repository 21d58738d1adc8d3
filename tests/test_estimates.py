"""Tests that estimates stay within their documented error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from maskline.estimates import emails
from maskline.queries import estimates, measures_sql, shared_sql
from maskline.queries.defaults import MID_MONTH
from tests.builders import at, make_person, make_typed_df
from tests.comparison import run_duckdb_query, collect_sorted_rows


@pytest.fixture
def records(any_data_dir) -> list[dict]:
    """Return the typed records, normalized the same way as in the estimate queries."""
    sql = f"""
        SELECT seq, fetched_at, {shared_sql.FETCH_DAY} AS day, address.country, address.city, birthday,
            {shared_sql.lower("email")} AS email, {shared_sql.lower("lastname")} AS lastname,
            {shared_sql.extract_digits("phone")} AS phone, DATE '2025-01-01' - {shared_sql.birth_date("birthday")} AS age
        FROM typed_records
    """
    return run_duckdb_query(sql, any_data_dir).to_pylist()


def group_values_by(records: list[dict], key: str, field: str) -> dict:
    groups = defaultdict(list)
    for record in records:
        groups[record[key]] += [record[field]] if record[field] is not None else []
    return groups


def is_within_tolerance(estimate: int, values: list) -> bool:
    return abs(estimate - len(set(values))) <= max(3, 0.05 * len(set(values)))


def test_distinct_counts(spark, any_data_dir, records):
    fields = ("email", "phone", "lastname", "city")
    exact = {
        (key, field): values
        for field in fields
        for key, values in group_values_by(records, "country", field).items()
    }
    rows = collect_sorted_rows(estimates.approx_distinct_counts(spark, any_data_dir))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(values) for key, values in exact.items()
    }
    assert all(
        is_within_tolerance(estimate, exact[key, field]) and (count or not estimate)
        for key, field, count, estimate in rows
    )


def test_frequent_values(spark, any_data_dir, records):
    rows = collect_sorted_rows(estimates.approx_frequent_values(spark, any_data_dir))
    for field in ("email", "phone", "birthday"):
        exact = Counter(
            record[field] for record in records if record[field] is not None
        )
        total, frequent_items = exact.total(), {
            row[1]: row[2:] for row in rows if row[0] == field
        }
        assert {item for item, count in exact.items() if count >= 0.002 * total} <= set(
            frequent_items
        )
        for item, (value_count, estimate) in frequent_items.items():
            assert value_count == total and exact[item] >= 0.001 * total >= abs(
                estimate - exact[item]
            )


def test_age_quantiles(spark, any_data_dir, records):
    ages = {
        country: sorted(values)
        for country, values in group_values_by(records, "country", "age").items()
        if values
    }
    rows = collect_sorted_rows(estimates.approx_age_quantiles(spark, any_data_dir))
    assert {row[:2] for row in rows} == {
        (country, percentile) for country in ages for percentile in range(10, 100, 10)
    }
    for country, percentile, count, age in rows:
        lower_rank = bisect_left(ages[country], age)
        upper_rank = bisect_right(ages[country], age)
        assert count == len(ages[country]) and lower_rank < upper_rank
        assert (
            100 * upper_rank >= (percentile - 1) * count
            and 100 * lower_rank <= (percentile + 1) * count
        )


def test_emails_to_date(spark, any_data_dir, records):
    emails_by_day = {
        day: values
        for day, values in group_values_by(records, "day", "email").items()
        if values
    }
    rows = collect_sorted_rows(estimates.approx_emails_to_date(spark, any_data_dir))
    assert {row[0]: row[1] for row in rows} == {
        day: len(values) for day, values in emails_by_day.items()
    }
    for end_day, _, *window_estimates in rows:
        for estimate, window_days in zip(window_estimates, (1, 7, 9_999)):
            window_emails = [
                email
                for day in emails_by_day
                if end_day - timedelta(window_days) < day <= end_day
                for email in emails_by_day[day]
            ]
            assert is_within_tolerance(estimate, window_emails)


def test_daily_sketches_can_be_saved_incrementally(spark, tmp_path):
    for day, user_ids in [(0, range(5)), (7, range(99)), (7, range(3, 9))]:
        records = [
            make_person(email=f"{user_id}@mail.example", fetched_at=at(days=day))
            for user_id in user_ids
        ]
        sketches = emails.save_daily_sketches(
            make_typed_df(spark, records), str(tmp_path)
        )
    assert [
        row[1:]
        for row in collect_sorted_rows(emails.estimate_distinct_emails(sketches))
    ] == [(5, 5, 5, 5), (6, 6, 6, 9)]


def test_saved_sketches_and_bloom_filters_contain_no_plaintext_email(spark, tmp_path):
    typed_df = make_typed_df(spark, [make_person(email="readable@mail.example")])
    sketches_df = emails.save_daily_sketches(typed_df, str(tmp_path / "days")).read(
        "days"
    )
    bloom_filter_df = emails.save_email_bloom_filter(
        typed_df, str(tmp_path / "filter")
    ).read("words")
    assert all(
        rows and "readable" not in str(rows)
        for rows in (
            collect_sorted_rows(sketches_df),
            collect_sorted_rows(bloom_filter_df),
        )
    )


def test_seen_before_has_no_false_negatives_and_few_false_positives(
    spark, any_data_dir, records
):
    email_records = [record for record in records if record["email"] is not None]
    historical_emails = {
        record["email"] for record in email_records if record["fetched_at"] < MID_MONTH
    }
    incoming_emails = {
        record["seq"]: record["email"]
        for record in email_records
        if record["fetched_at"] >= MID_MONTH
    }
    rows = collect_sorted_rows(estimates.approx_seen_before(spark, any_data_dir))

    assert [seq for seq, _ in rows] == sorted(incoming_emails)
    positives, negatives = (
        {incoming_emails[seq] for seq, seen in rows if seen is flag}
        for flag in (True, False)
    )
    assert not negatives & (
        historical_emails | positives
    ) and positives | negatives == set(incoming_emails.values())
    assert len(positives - historical_emails) <= 0.01 * len(negatives) + 2


def test_sampled_usage(spark, any_data_dir):
    statements = {
        "total_users": measures_sql.TABLE_SIZE,
        "gmail_users": f"SELECT count(*) FROM ({measures_sql.PROVIDER_USERS})",
        "germany_gmail_users": measures_sql.LOCAL_USER_COUNT,
        "over_60_gmail_users": measures_sql.SENIOR_USER_COUNT,
    }
    rows = collect_sorted_rows(estimates.sampled_usage_estimates(spark, any_data_dir))
    assert rows == collect_sorted_rows(
        estimates.sampled_usage_estimates(spark, any_data_dir)
    )
    assert [row[0] for row in rows] == sorted(statements)
    for measure, sample_count, estimate, margin in rows:
        exact = run_duckdb_query(statements[measure], any_data_dir)[0][0].as_py()
        assert estimate == 10 * sample_count and abs(
            estimate - exact
        ) <= 30 + 15 * math.sqrt(exact)
        assert margin == pytest.approx(1.96 * math.sqrt(90 * sample_count))
