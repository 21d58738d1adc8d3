"""Publishing, gating, repairing and erasing, and what a stop does to them. All people are made up for the tests."""

import hashlib
from functools import reduce

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskline.plans import catalog, erasure, gate, incremental, load, repair, reporting
from maskline.queries.defaults import REPORT_CONFIG
from maskline.sources import database, scratch
from maskline.sources.store import Store
from tests.builders import at, make_df, make_person, make_persons_df, place, make_raw_df
from tests.comparison import collect_sorted_rows
from tests.stops import stop_at_commit


def test_sql_reads_consistent_snapshot_after_failed_refresh(spark, tmp_path):
    old_df, new_df = (
        make_persons_df(spark, [{"city": city}] * 2) for city in ("Old", "New")
    )
    catalog.publish_table(old_df, "editions", str(tmp_path))
    failing_df = new_df.filter(F.assert_true(F.col("id") < 2, "disk full").isNull())
    with pytest.raises(Exception, match="disk full"):
        catalog.publish_table(failing_df, "editions", str(tmp_path))
    assert collect_sorted_rows(
        spark.sql("SELECT * FROM editions")
    ) == collect_sorted_rows(old_df)
    catalog.publish_table(new_df, "editions", str(tmp_path))
    assert collect_sorted_rows(
        spark.newSession().sql("SELECT * FROM editions")
    ) == collect_sorted_rows(new_df)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    ) == collect_sorted_rows(new_df)


def test_database_report_compares_strings_exactly_and_handles_extreme_ids(
    spark, tmp_path
):
    persons_df = make_persons_df(
        spark,
        [{"country": country} for country in ("Germany", "Germany ", "germany", "")],
    )
    target = database.create_embedded_database(spark)
    database.replace_rows(
        persons_df.withColumn("id", F.lit([0, -(2**63), 0, 7, 2**63 - 1])[F.col("id")]),
        target,
    )
    summary = (
        reporting.save_report(
            database.read_rows(spark, target), str(tmp_path), REPORT_CONFIG
        )
        .read("summary")
        .first()
    )
    assert summary[:3] == (4, 25.0, ":1; Germany:1; Germany :1; germany:1")


def test_quality_gate_enforces_both_thresholds_and_evaluates_each_day_once(
    spark, settings
):
    def make_daily_df(day: int, valid_count: int, reject_count: int) -> DataFrame:
        records = [
            make_person(firstname=f"N{n}", address=place(city=f"Day {day}"))
            for n in range(valid_count)
        ]
        return make_raw_df(
            spark, [*records, *[None] * reject_count], 100 * day, at(days=day)
        )

    daily_dfs = [
        make_daily_df(day, *counts)
        for day, counts in enumerate([(5, 1), (17, 3), (8, 0), (10, 0), (5, 0), (2, 0)])
    ]
    assert (
        gate.refresh_with_quality_gate(daily_dfs[0], settings.table, 2025)
        .read("persons")
        .isEmpty()
    )
    gate.refresh_with_quality_gate(
        reduce(DataFrame.union, daily_dfs[:3]), settings.table, 2025
    )
    with stop_at_commit(settings.table):
        gate.refresh_with_quality_gate(
            reduce(DataFrame.union, daily_dfs), settings.table, 2025
        )
    assert (
        collect_sorted_rows(load.read_persons(spark, settings.table), "city")
        == [("Day 1",)] * 17
    )
    for _ in range(2):
        store = gate.refresh_with_quality_gate(
            reduce(DataFrame.union, daily_dfs), settings.table, 2025
        )

    decisions = [
        row[1:]
        for row in collect_sorted_rows(
            store.read("decisions"), "fetch_day", "decision", "live_rows"
        )
    ]
    assert decisions[:3] == [("too_dirty", 0), ("published", 17), ("too_small", 17)]
    assert decisions[3:] == [("published", 10), ("published", 5), ("too_small", 5)]
    assert collect_sorted_rows(store.read("persons"), "id", "city") == [
        (row_id, "Day 4") for row_id in range(18, 23)
    ]
    assert (
        gate.Limits(20, 10).decide(fetched=10, dropped=2, rows=8, live_rows=80)
        == "published"
    )


def test_quarantine_replay_appends_recovered_persons_once_and_retains_only_invalid_records(
    spark, settings
):
    birthdays = [
        "1990-01-01",
        "01.01.1990",
        "24.12.1950",
        "24.12.1950",
        "31.02.1990",
        "1.1.1990",
    ]
    records = [
        *(make_person(birthday=birthday) for birthday in birthdays),
        make_person(birthday="02.02.1990", phone=5),
    ]
    incremental.append_new_people(
        make_raw_df(spark, records), settings.table, 2025, 1, settings.quarantine
    )
    with stop_at_commit(settings.quarantine):
        repair.replay_quarantine(spark, settings, [repair.DOTTED_BIRTHDAY_REPAIR], 2)
    quarantine_store = repair.replay_quarantine(
        spark, settings, [repair.DOTTED_BIRTHDAY_REPAIR], 2
    )
    repaired_rows = [(1, "duplicate", 1), (2, "recovered", 2), (3, "duplicate", 2)]
    rejected_rows = [(4, "bad_birthday"), (5, "bad_birthday"), (6, "malformed")]
    assert collect_sorted_rows(
        quarantine_store.read("fates"), "seq", "fate", "stored_id"
    ) == repaired_rows + [(*row, None) for row in rejected_rows]

    quarantine_store = repair.replay_quarantine(
        spark, settings, [repair.DOTTED_BIRTHDAY_REPAIR], 3
    )
    assert (
        collect_sorted_rows(quarantine_store.read("rejects"), "seq", "verdict")
        == rejected_rows
    )
    persons_df = load.read_persons(spark, settings.table)
    assert collect_sorted_rows(persons_df, "id", "load_no", "age_group") == [
        (1, 1, "[30-39]"),
        (2, 2, "[70-79]"),
    ]


@pytest.fixture
def erasable(spark, tmp_path) -> tuple:
    """Return `erasure.erase` arguments covering one person's email, a shared placeholder and an unknown email."""
    records_to_erase = [
        make_person(email="Gone@mail.example"),
        make_person(email="gone@mail.example"),
        {"email": "gone@mail.example"},
    ]
    shared_email_records = [
        make_person(email="none@mail.example", birthday=f"199{digit}-01-01")
        for digit in range(6)
    ]
    landing_path, table_path, receipt_path = (
        str(tmp_path / name) for name in ("landing", "persons", "receipt")
    )
    landing_store = erasure.land_records(
        make_raw_df(
            spark, [make_person(), *records_to_erase, *shared_email_records, None]
        ),
        landing_path,
    )
    incremental.append_new_people(landing_store.read("records"), table_path, 2025, 1)
    emails = [
        "GONE@mail.example",
        "gone@mail.example",
        "none@mail.example",
        "never@mail.example",
        None,
    ]
    return (
        make_df(spark, [(email,) for email in emails], "email string"),
        landing_path,
        table_path,
        receipt_path,
    )


def test_interrupted_erasure_resumes_and_purges_email_from_all_files(
    spark, erasable, tmp_path
):
    _, landing_path, table_path, _ = erasable
    with stop_at_commit(landing_path):
        erasure.erase(*erasable)
    receipt_store = erasure.erase(*erasable)

    outcomes = {
        "gone": ("erased", 3, 1, 2),
        "none": ("shared", 0, 0, None),
        "never": ("erased", 0, 0, None),
    }
    expected = [
        (hashlib.sha256(f"{name}@mail.example".encode()).hexdigest(), *row)
        for name, row in outcomes.items()
    ]
    assert collect_sorted_rows(receipt_store.read("receipt")) == sorted(expected)
    assert collect_sorted_rows(Store(spark, landing_path).read("records"), "seq") == [
        (seq,) for seq in (0, *range(4, 11))
    ]
    assert collect_sorted_rows(load.read_persons(spark, table_path), "id") == [
        (row_id,) for row_id in (1, *range(3, 9))
    ]
    contents = [
        pq.ParquetFile(file).read().to_pylist() for file in tmp_path.rglob("*.parquet")
    ]
    assert "gone@" not in str(contents).lower()


def test_erasure_reports_files_from_previous_runs_it_is_not_allowed_to_delete(
    spark, erasable, monkeypatch
):
    monkeypatch.setattr(scratch, "_own_folders", set())
    undeleted_dirs = erasure.erase(*erasable).facts["left_to_delete"]
    assert [spark.read.parquet(path).count() for path in undeleted_dirs] == [8, 8, 11]
