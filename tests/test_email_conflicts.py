"""Emails whose records disagree. All people here are made up for the tests."""

import pytest

from maskline import schemas
from maskline.linkage.emails import find_conflicts
from maskline.operators.sizing import (
    get_max_shuffle_partitions,
    estimate_partition_count,
)
from maskline.session import session_settings
from tests.builders import at, make_df, make_person, place, make_typed_df
from tests.comparison import collect_sorted_rows
from tests.shuffles import measure_shuffle


def make_records_for_email(email: str) -> list[dict]:
    return [
        make_person(email=email, firstname="ADA", phone="+1 (23)"),
        make_person(
            email=email.upper(), firstname="ada", phone="123", birthday="1990-1-1"
        ),
        make_person(
            email=email,
            firstname=None,
            lastname=None,
            phone="none",
            birthday=None,
            address=None,
        ),
        make_person(email=email, firstname="", address=place(country="germany")),
        make_person(email=email, address=place(country="")),
    ]


def make_unrelated_records(count: int) -> list[dict]:
    return [
        make_person(email=f"user{i}@mail.example", phone=str(i)) for i in range(count)
    ]


@pytest.mark.parametrize("repeats", [1, 40], ids=["ordinary", "hot"])
def test_distinct_counts_exclude_nulls_and_include_empty_strings_regardless_of_skew(
    spark, repeats
):
    records = (
        make_records_for_email("a@mail.example") * repeats
        + make_records_for_email("b@mail.example")
        + make_unrelated_records(200)
    )
    assert collect_sorted_rows(find_conflicts(make_typed_df(spark, records))) == [
        ("a@mail.example", 5 * repeats, 2, 1, 2, 2, 3),
        ("b@mail.example", 5, 2, 1, 2, 2, 3),
    ]


@pytest.mark.parametrize("repeats", [1, 100], ids=["ordinary", "hot"])
def test_no_conflicts_for_consistent_records_or_invalid_emails(spark, repeats):
    consistent = [
        make_person(),
        make_person(firstname="ADA"),
        {"email": make_person()["email"]},
    ]
    invalid = [
        make_person(email=email, firstname=name)
        for email in (None, "", "nobody")
        for name in ("Ada", "Bo")
    ]
    assert (
        collect_sorted_rows(
            find_conflicts(
                make_typed_df(
                    spark,
                    (consistent + invalid) * repeats + make_unrelated_records(200),
                )
            )
        )
        == []
    )


def test_duplicate_rows_increase_record_count_but_not_distinct_counts(spark):
    records = [make_person(), make_person(lastname="Reed"), *make_unrelated_records(50)]
    rows = [
        {"seq": seq, "fetched_at": at(), **record} for seq, record in enumerate(records)
    ]
    assert collect_sorted_rows(
        find_conflicts(make_df(spark, rows * 2, schemas.TYPED_RECORDS_SCHEMA))
    ) == [("ada@mail.example", 4, 1, 2, 0, 1, 1)]


def test_empty_input_returns_no_conflicts(spark):
    assert collect_sorted_rows(find_conflicts(make_typed_df(spark, []))) == []


def test_non_skewed_emails_shuffle_one_row_per_record(spark):
    typed_df = make_typed_df(
        spark, make_records_for_email("a@mail.example") + make_unrelated_records(2_000)
    )
    assert measure_shuffle(spark, lambda: find_conflicts(typed_df)).rows_written < 2_500


def test_hot_key_values_are_distributed_across_tasks(spark):
    typed_df = make_typed_df(
        spark,
        [make_person(phone=str(i)) for i in range(2_000)] + make_unrelated_records(200),
    )
    # AQE would otherwise coalesce a shuffle this small into one partition.
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            measure_shuffle(spark, lambda: find_conflicts(typed_df)).most_rows_in_a_task
            < 1_000
        )


def test_partition_count_scales_with_input_size(spark):
    assert estimate_partition_count(spark.range(10)) == get_max_shuffle_partitions(
        spark.range(10)
    )
    assert estimate_partition_count(
        spark.range(2**34)
    ) == 16 * estimate_partition_count(spark.range(2**30))
