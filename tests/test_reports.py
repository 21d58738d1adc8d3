"""Test the usage report, report persistence and data profiling."""

from datetime import date

from maskline.operators import packed_lists, report
from maskline.operators.report import Questions
from maskline.plans import load, reporting
from maskline.sources.store import Store
from tests.builders import at, make_df, make_person, make_persons_df, make_raw_df
from tests.comparison import collect_sorted_rows

QUESTIONS = Questions(provider="gmail.example")


def compute_summary(spark, attributes, config=QUESTIONS) -> tuple:
    (row,) = collect_sorted_rows(
        report.summary(
            report.compute_report(make_persons_df(spark, attributes), config)
        )
    )
    return row


def make_country_rows(country_counts: dict) -> list[dict]:
    return [
        {"country": country}
        for country, count in country_counts.items()
        for _ in range(count)
    ]


def test_percentage_uses_total_person_count_and_top_three_includes_ties(spark):
    persons = (
        make_country_rows({"Germany": 5, "B": 4, "D": 3, "C": 3, "E": 1})
        + [{"email_provider": "other.example"}] * 14
    )
    assert compute_summary(spark, persons) == (
        30,
        16.67,
        "Germany:5; B:4; C:3; D:3",
        0,
        "[30-39]:16",
    )


def test_null_country_is_ranked_but_not_listed(spark):
    assert (
        compute_summary(spark, make_country_rows({None: 4, "A": 3, "B": 2, "C": 1}))[2]
        == "A:3; B:2"
    )


def test_centenarians_count_as_seniors_only_when_configured(spark):
    persons = [
        {"age_group": label} for label in ("[20-29]", "[60-69]", "[100-109]", None)
    ]
    assert compute_summary(spark, persons)[3:] == (
        1,
        "[100-109]:1; [20-29]:1; [60-69]:1",
    )
    assert (
        compute_summary(
            spark, persons, Questions("gmail.example", count_centenarians=True)
        )[3]
        == 2
    )


def test_report_handles_no_matching_users_and_empty_input(spark):
    assert compute_summary(
        spark, [{"email_provider": None}, {"email_provider": "GMAIL.example"}]
    ) == (2, 0.0, None, 0, None)
    assert compute_summary(spark, []) == (0, None, None, 0, None)


def test_unpack_counts_handles_edge_case_keys(spark):
    packed_df = make_df(
        spark, [("a: b:3; c; d:4; :5; e:6\n; f:" + "9" * 19,), (None,)], "packed string"
    )
    expected_entries = [
        ("a: b", 3),
        ("c", None),
        ("d", 4),
        ("", 5),
        ("e:6\n", None),
        ("f:" + "9" * 19, None),
    ]
    assert collect_sorted_rows(packed_lists.unpack_counts(packed_df)) == [
        (n, *entry) for n, entry in enumerate(expected_entries, 1)
    ]


def test_report_run_preserves_previous_reports(spark, settings, tmp_path):
    output_dir = str(tmp_path / "reports")
    for day, country_counts in enumerate([{"Germany": 1, "B": 1, "C": 2}, {"C": 1}]):
        load.bootstrap_persons_table(
            make_persons_df(spark, make_country_rows(country_counts)), settings.table
        )
        reporting.run_report(spark, settings.table, output_dir, QUESTIONS, at(days=day))

    assert reporting.list_report_runs(spark, output_dir) == [at(days=0), at(days=1)]
    first_report = reporting.get_saved_report(spark, output_dir, at(days=0))
    assert collect_sorted_rows(
        first_report.read("summary"), "germany_gmail_percentage", "remaining_percentage"
    ) == [(25.0, 75.0)]
    assert collect_sorted_rows(first_report.read("top_countries")) == [
        (1, 1, "C", 2),
        (2, 2, "B", 1),
        (3, 2, "Germany", 1),
    ]
    assert collect_sorted_rows(first_report.read("age_distribution")) == [
        (1, "[30-39]", 4)
    ]


def test_backfill_overwrites_only_requested_day(spark, tmp_path):
    def make_two_day_df(*records_per_day):
        first_day_df, second_day_df = (
            make_raw_df(spark, records, 10 * n, at(days=n))
            for n, records in enumerate(records_per_day)
        )
        return first_day_df.union(second_day_df)

    reporting.backfill_daily_reports(
        make_two_day_df([make_person()], ["[]"]), str(tmp_path), 2025
    )
    persons = [make_person(), make_person(firstname="Bo")]
    reports_df = reporting.backfill_daily_reports(
        make_two_day_df(persons, persons), str(tmp_path), 2025, days=[date(2025, 3, 2)]
    )
    assert collect_sorted_rows(reports_df, "fetch_day", "total_users") == [
        (date(2025, 3, 1), 1),
        (date(2025, 3, 2), 2),
    ]


def test_profile_sorts_by_count_then_name_and_truncates_ties(spark, tmp_path):
    country_counts = {"F": 1, "E": 1, "D": 1, "": 1, "Z": 3, "a": 2, None: 9}
    reporting.save_profile(
        make_persons_df(spark, make_country_rows(country_counts)), str(tmp_path)
    )
    profile = Store(spark, str(tmp_path)).read_document("profile")
    assert (profile["total_records"], profile["unique_values"]["country"]) == (18, 6)
    assert list(profile["most_common_countries"].items()) == [
        ("Z", 3),
        ("a", 2),
        ("", 1),
        ("D", 1),
        ("E", 1),
    ]
