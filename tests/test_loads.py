"""Full and incremental loads, and what a stop does to them. All people here are made up for the tests."""

import json
from dataclasses import replace

import pytest

from maskline import schemas
from maskline.operators.decoding import decode_json
from maskline.plans import export, incremental, load, triage
from maskline.queries import steps
from maskline.sources.store import Store
from tests.builders import (
    at,
    make_df,
    make_masked_row,
    make_person,
    make_persons_df,
    place,
    make_raw_df,
    make_response,
    make_typed_df,
)
from tests.comparison import collect_sorted_rows
from tests.stops import stop_at_commit


def make_person_in_city(city: str, **overrides) -> dict:
    return make_person(address=place(city=city), **overrides)


def stored(spark, settings, *columns) -> list[tuple]:
    return collect_sorted_rows(load.read_persons(spark, settings.table), *columns)


def test_load_writes_rows_profile_counts_and_rejects(spark, settings):
    first_page = [
        make_person_in_city("B"),
        make_person(email="nobody"),
        make_person_in_city("B", id=9),
        None,
    ]
    responses = [
        make_response(0, data=first_page),
        make_response(1, data=[make_person(phone=5), make_person_in_city("A")]),
        make_response(2, status=404),
    ]
    store = load.load_responses(
        make_df(spark, responses, schemas.API_RESPONSES_SCHEMA), settings
    )

    masked_email = "****@mail.example"
    assert stored(spark, settings, "id", "city", "email") == [
        (1, "B", masked_email),
        (2, "A", masked_email),
    ]
    expected_counts = {
        "fetched": 6,
        "valid": 4,
        "cleaned": 3,
        "duplicate": 1,
        "unique": 2,
        "anonymized": 2,
        "stored": 2,
    }
    assert dict(collect_sorted_rows(load.read_stage_counts(store))) == expected_counts
    assert store.read_document("profile") == {
        "total_records": 2,
        "unique_values": {"city": 2, "country": 1, "age_group": 1, "email_provider": 1},
        "most_common_countries": {"Germany": 2},
        "age_group_distribution": {"[30-39]": 2},
        "top_email_providers": {"mail.example": 2},
    }
    rejects = collect_sorted_rows(
        Store(spark, settings.quarantine).read("rejects"),
        "page_no",
        "record_pos",
        "verdict",
        "record",
    )
    assert [(*row[:3], json.loads(row[3])) for row in rejects] == [
        (0, 1, "bad_email", make_person(email="nobody")),
        (0, 3, "not_object", None),
        (1, 0, "malformed", make_person(phone=5)),
    ]


def test_deduplication_compares_number_literals_in_records_and_pages(spark, settings):
    literal_pairs = {
        "small": ("-0.000512", '"-0.000512"'),
        "large": ("12345678.5", '"12345678.5"'),
        "notation": ("0.0001", '"1.0E-4"'),
        "precision": ("0.12345678901234567891", "0.12345678901234567892"),
        "range": ("1e400", '"Infinity"'),
    }
    template = json.dumps(make_person(address=place(city="CITY", latitude="NUMBER")))
    texts = [
        template.replace("CITY", city).replace('"NUMBER"', literal)
        for city in literal_pairs
        for literal in literal_pairs[city]
    ]
    expected = sorted(
        [("small",), ("large",), *[("notation",), ("precision",), ("range",)] * 2]
    )
    load.load_json_records(make_raw_df(spark, texts), settings)
    assert stored(spark, settings, "city") == expected
    page = make_response(0, body='{"data": [' + ", ".join(texts) + "]}")
    load.load_responses(make_df(spark, [page], schemas.API_RESPONSES_SCHEMA), settings)
    assert stored(spark, settings, "city") == expected


def test_valid_and_rejected_records_are_written_to_separate_partitions(spark, tmp_path):
    texts = [json.dumps(make_person()), json.dumps(make_person(email="nobody")), "[]"]
    (output_dir,) = triage.split_by_verdict(
        decode_json(make_raw_df(spark, texts)), ["seq"], str(tmp_path)
    ).folders("records")
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/outcome=valid")) == [
        (0, texts[0], "valid")
    ]
    rejected = collect_sorted_rows(spark.read.parquet(f"{output_dir}/outcome=rejected"))
    assert rejected == [(1, texts[1], "bad_email"), (2, "[]", "not_object")]


def test_batched_write_limits_files_to_1000_rows(spark, medium_dir):
    rows_per_file_df = (
        steps.table_written_in_batches(spark, medium_dir)
        .groupBy("_metadata.file_path")
        .count()
    )
    assert (
        max(row_count for _, row_count in collect_sorted_rows(rows_per_file_df))
        == 1_000
    )


def test_ids_are_never_reused_even_across_an_empty_load(spark, settings):
    load.bootstrap_persons_table(
        make_df(
            spark, [make_masked_row(-5), make_masked_row(40)], schemas.PERSONS_SCHEMA
        ),
        settings.table,
    )
    load.load_json_records(
        make_raw_df(spark, [make_person_in_city("A"), make_person_in_city("B")]),
        settings,
    )
    assert stored(spark, settings, "id", "city") == [(41, "A"), (42, "B")]
    empty_df = load.load_json_records(make_raw_df(spark, ["{"]), settings).read(
        "persons"
    )
    assert (empty_df.count(), len(empty_df.columns)) == (0, 20)
    load.load_json_records(make_raw_df(spark, [make_person_in_city("C")]), settings)
    assert stored(spark, settings, "id", "city") == [(43, "C")]


@pytest.mark.parametrize(
    "after_committing, seen_meanwhile", [(False, (1, "Lowford")), (True, (2, "New"))]
)
def test_interrupted_load_is_atomic_and_retry_is_idempotent(
    spark, settings, after_committing, seen_meanwhile
):
    load.bootstrap_persons_table(make_persons_df(spark, [{}]), settings.table)
    raw_df = make_raw_df(spark, [make_person_in_city("New")])
    with stop_at_commit(settings.table, after_committing):
        load.load_json_records(raw_df, settings, "monday")
    assert stored(spark, settings, "id", "city") == [seen_meanwhile]
    load.load_json_records(raw_df, settings, "monday")
    assert stored(spark, settings, "id", "city") == [(2, "New")]


def test_interrupted_initial_load_leaves_no_readable_table(spark, settings):
    with stop_at_commit(settings.table):
        load.bootstrap_persons_table(make_persons_df(spark, [{}]), settings.table)
    with pytest.raises(FileNotFoundError):
        load.read_persons(spark, settings.table)


def test_rejects_quarantine_path_inside_masked_table():
    with pytest.raises(ValueError, match="outside"):
        load.LoadSettings("/lake/persons", "/lake/persons/rejects")


def test_load_respects_rows_per_file(spark, settings):
    typed_df = make_typed_df(spark, [make_person_in_city(str(i)) for i in range(5)])
    persons_df = load.load_typed_records(
        typed_df, replace(settings, rows_per_file=2)
    ).read("persons")
    assert (
        max(
            row_count
            for _, row_count in collect_sorted_rows(
                persons_df.groupBy("_metadata.file_path").count()
            )
        )
        <= 2
    )


def test_jsonl_counts_and_rejects_are_attributed_to_fetch_day(
    spark, settings, tmp_path
):
    # The incomplete JSON line is intentionally truncated.
    lines_by_day = {
        "2025-03-01": [json.dumps(make_person()), " \t", '{"cut": '],
        "2025-03-02": [json.dumps(make_person()) + "\r", "{}"],
    }
    for day, lines in lines_by_day.items():
        partition_dir = tmp_path / "landing" / f"fetch_day={day}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "part.jsonl").write_text("\n".join(lines))
    store = load.load_json_files(spark, str(tmp_path / "landing"), settings)
    assert [row[1:] for row in collect_sorted_rows(store.read("daily_counts"))] == [
        (2, 1, 0, 0, 1),
        (2, 0, 1, 1, 0),
    ]
    rejects = collect_sorted_rows(
        Store(spark, settings.quarantine).read("rejects"), "file", "verdict"
    )
    assert [(file.split("=")[-1], verdict) for file, verdict in rejects] == [
        ("2025-03-01/part.jsonl", "not_object"),
        ("2025-03-02/part.jsonl", "missing_field"),
    ]


def test_append_deduplicates_identities_across_batches_and_retries(spark, settings):
    first_df = make_raw_df(
        spark, [make_person_in_city("A"), make_person_in_city("A")], first_seq=10
    )
    second_df = make_raw_df(spark, [make_person_in_city("A"), make_person_in_city("B")])
    incremental.append_new_people(first_df, settings.table, 2025, 1)
    with stop_at_commit(settings.table):
        incremental.append_new_people(second_df, settings.table, 2025, 2)
    for _ in range(2):
        store = incremental.append_new_people(second_df, settings.table, 2025, 2)
    assert stored(spark, settings, "id", "load_no", "seq", "city") == [
        (1, 1, 10, "A"),
        (2, 2, 1, "B"),
    ]
    assert store.read("identities").dtypes == [("identity", "binary"), ("id", "bigint")]


def test_append_raises_when_existing_rows_have_no_identities(spark, settings):
    incremental.append_new_people(
        make_raw_df(spark, [make_person()]), settings.table, 2025, 1
    )
    load.bootstrap_persons_table(make_persons_df(spark, [{}]), settings.table)
    with pytest.raises(ValueError, match="identities"):
        incremental.append_new_people(
            make_raw_df(spark, [make_person()]), settings.table, 2025, 2
        )


def test_upsert_is_idempotent_and_late_records_do_not_overwrite_newer_ones(
    spark, settings
):
    unaffected_person = make_person(email="other@mail.example", seq=2)
    newer_df = make_typed_df(
        spark,
        [make_person_in_city("New", seq=1, fetched_at=at(days=5)), unaffected_person],
    )
    late_df = make_typed_df(
        spark,
        [
            make_person_in_city(
                "Old", email="ADA@mail.example", seq=3, fetched_at=at(days=1)
            )
        ],
    )
    incremental.upsert_by_email(newer_df, settings.table, 2025, "first")
    with stop_at_commit(settings.table):
        incremental.upsert_by_email(late_df, settings.table, 2025, "second")
    for _ in range(2):
        store = incremental.upsert_by_email(late_df, settings.table, 2025, "second")
    current_rows = collect_sorted_rows(
        store.read("current"), "seq", "city", "first_fetched_at", "record_count"
    )
    assert current_rows == [(1, "New", at(days=1), 2), (2, "Lowford", at(minutes=1), 1)]


def test_merge_keeps_lowest_ids_and_is_idempotent(spark, settings):
    existing_rows = [
        {"city": city, "email_provider": "mail.example"}
        for city in ("A", "A", "A", "Gone", None)
    ]
    load.bootstrap_persons_table(make_persons_df(spark, existing_rows), settings.table)
    raw_df = make_raw_df(
        spark,
        [
            make_person_in_city("A"),
            make_person_in_city("A", firstname="Bo"),
            make_person_in_city(None),
            make_person_in_city("New"),
        ],
    )

    store = incremental.merge_refresh(raw_df, settings.table, 2025)
    expected = [(1, "A"), (2, "A"), (5, None), (6, "New")]
    assert stored(spark, settings, "id", "city") == expected
    assert collect_sorted_rows(store.read("changed_rows")) == [
        (3, "deleted"),
        (4, "deleted"),
        (6, "inserted"),
    ]

    assert (
        incremental.merge_refresh(raw_df, settings.table, 2025)
        .read("changes")
        .isEmpty()
    )
    assert stored(spark, settings, "id", "city") == expected


def test_merge_supports_incrementally_loaded_table(spark, settings):
    incremental.append_new_people(
        make_raw_df(spark, [make_person_in_city("A")]), settings.table, 2025, 1
    )
    incremental.merge_refresh(
        make_raw_df(spark, [make_person_in_city("B"), make_person_in_city("A")]),
        settings.table,
        2025,
    )
    assert stored(spark, settings, "id", "city") == [(1, "A"), (2, "B")]


def test_export_avoids_partition_name_collisions_and_overwrites_previous_export(
    spark, tmp_path
):
    countries = [
        None,
        "",
        "unknown",
        "Chad",
        "chad",
        "Chad ",
        "a/b:c; d",
        "__HIVE_DEFAULT_PARTITION__",
        "é" * 500,
    ]
    persons_df = make_persons_df(spark, [{"country": country} for country in countries])
    export.export_by_country(
        make_persons_df(spark, [{"country": "Earlier"}]), str(tmp_path)
    )
    export_store = export.export_by_country(persons_df, str(tmp_path))

    assert collect_sorted_rows(
        export_store.read("persons").drop("country_folder")
    ) == collect_sorted_rows(persons_df)
    partition_dirs = collect_sorted_rows(
        export_store.read("manifest"), "country_folder"
    )
    assert len({partition_dir.lower() for (partition_dir,) in partition_dirs}) == len(
        countries
    )
    for row_id, country in enumerate(countries[:4], 1):
        assert collect_sorted_rows(
            export.read_country(export_store, country), "id"
        ) == [(row_id,)]


def test_external_readers_see_only_last_committed_export(spark, tmp_path):
    first_df, second_df = (
        make_persons_df(spark, [{"country": country}] * 2)
        for country in ("Earlier", "Later")
    )

    def read_exported_parquet() -> list[tuple]:
        return collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "persons")), *first_df.columns
        )

    export.export_by_country(first_df, str(tmp_path))
    with stop_at_commit(str(tmp_path)):
        export.export_by_country(second_df, str(tmp_path))
    assert read_exported_parquet() == collect_sorted_rows(first_df)
    export.export_by_country(second_df, str(tmp_path))
    assert read_exported_parquet() == collect_sorted_rows(second_df)
