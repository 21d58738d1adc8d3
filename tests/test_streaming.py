"""Continuous jobs across batches, stops and restarts. All people here are made up for the tests."""

import json
import os

import pyarrow.parquet as pq
import pytest

from maskline import schemas
from maskline.queries.defaults import REPORT_CONFIG
from maskline.session import session_settings
from maskline.sources import scratch
from maskline.sources.files import SharedPath
from maskline.sources.store import Store
from maskline.streaming import bursts, ingest, masked_rows, monitors
from maskline.streaming.feeds import replay_table, read_parquet_stream
from maskline.streaming.plumbing import drain
from tests.builders import (
    START_TIME,
    make_arrow_table,
    at,
    make_df,
    make_masked_row,
    make_person,
    make_persons_df,
    place,
    make_response,
)
from tests.comparison import collect_sorted_rows
from tests.stops import stop_at_commit


class StreamingJobHarness:
    """Feeds a streaming job one batch at a time, restarting it from its checkpoint for each batch."""

    def __init__(self, spark, base_dir, schema, start_job):
        self.spark = spark
        self.schema = schema
        self.start_job = start_job
        self.inbox = base_dir / "inbox"
        self.location = str(base_dir / "persons")
        self.checkpoint = str(base_dir / "progress")
        self.inbox.mkdir()

    def send(self, rows, with_stops=False) -> Store:
        """Process `rows` as one batch and return the output store.

        If `with_stops` is set, first inject two failures: one just before the commit and one just after.
        """
        pq.write_table(
            make_arrow_table(rows, self.schema),
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet",
        )
        for after_commit in (False, True) if with_stops else ():
            with stop_at_commit(self.location, after_commit):
                self._run()
        self._run()
        return Store(self.spark, self.location)

    def _run(self):
        stream_df = read_parquet_stream(self.spark, str(self.inbox), self.schema)
        self.queries = self.start_job(stream_df, self.location, self.checkpoint)
        drain(self.queries)


def make_raw_rows(first_seq, records, fetched_at=START_TIME):
    return [
        (seq, fetched_at, json.dumps(record))
        for seq, record in enumerate(records, first_seq)
    ]


def test_load_deduplicates_persons_across_restarts(spark, settings, tmp_path):
    def start_job(raw_df, _location, checkpoint):
        return ingest.start_load(raw_df, settings, checkpoint)

    harness = StreamingJobHarness(
        spark, tmp_path, schemas.RAW_RECORDS_SCHEMA, start_job
    )
    assert (
        harness.send(make_raw_rows(0, [make_person(), make_person(id=2), {}]))
        .read("persons")
        .count()
        == 1
    )
    late_records = [
        make_person(email="ADA@mail.example"),
        make_person(firstname="Bo"),
        make_person(address=place(city=None)),
        [],
    ]
    store = harness.send(
        make_raw_rows(10, late_records, at(days=-400)), with_stops=True
    )
    assert collect_sorted_rows(store.read("persons"), "city") == [
        (None,),
        ("Lowford",),
        ("Lowford",),
    ]
    rejects = collect_sorted_rows(
        ingest.read_load_rejects(spark, settings), "seq", "verdict"
    )
    assert rejects == [(2, "missing_field"), (13, "not_object")]
    assert spark.read.parquet(
        settings.quarantine, recursiveFileLookup=True
    ).count() == len(rejects)


def test_late_records_are_counted_once_in_their_event_time_hour(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, schemas.RAW_RECORDS_SCHEMA, ingest.start_validation_counts
    )
    harness.send(
        make_raw_rows(0, [make_person()])
        + make_raw_rows(1, [make_person(phone=5)], at(days=9))
    )
    store = harness.send(
        make_raw_rows(2, [make_person(), 5], at(minutes=59)), with_stops=True
    )
    counts = collect_sorted_rows(store.read("counts"))
    assert counts == [
        (START_TIME, "not_object", 1),
        (START_TIME, "valid", 2),
        (at(days=9), "malformed", 1),
    ]
    assert collect_sorted_rows(store.read("rejects"), "seq") == [(1,), (3,)]


def test_reads_late_arriving_file_with_old_modification_time(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, schemas.RAW_RECORDS_SCHEMA, ingest.start_validation_counts
    )
    harness.send(make_raw_rows(0, [make_person()]))
    old_file = harness.inbox / "old.parquet"
    pq.write_table(
        make_arrow_table(make_raw_rows(1, [make_person()]), schemas.RAW_RECORDS_SCHEMA),
        old_file,
    )
    os.utime(old_file, (START_TIME.timestamp(),) * 2)
    assert collect_sorted_rows(harness.send([]).read("counts")) == [
        (START_TIME, "valid", 2)
    ]


def test_usage_report_reranks_top_countries_across_batches(spark, tmp_path):
    def start_job(persons_df, *paths):
        return masked_rows.start_usage_report(persons_df, REPORT_CONFIG, *paths)

    harness = StreamingJobHarness(spark, tmp_path, schemas.PERSONS_SCHEMA, start_job)
    assert (
        harness.send([make_masked_row(0)]).read("summary").first().top_three_countries
        == "Germany:1"
    )
    store = harness.send(
        [make_masked_row(n, country=country) for n, country in enumerate("AABBCCC", 1)],
        with_stops=True,
    )
    assert collect_sorted_rows(store.read("summary")) == [
        (8, 12.5, "C:3; A:2; B:2", 0, "[30-39]:8", 87.5)
    ]


def test_release_gate_buffers_rows_across_restarts_and_emits_exactly_once(
    spark, tmp_path
):
    harness = StreamingJobHarness(
        spark, tmp_path, schemas.PERSONS_SCHEMA, masked_rows.start_release_gate
    )

    def send_and_get_released_ids(ids, **options):
        store = harness.send(
            [make_masked_row(n, city="Rare" if n >= 100 else None) for n in ids],
            **options,
        )
        return [
            row_id for (row_id,) in collect_sorted_rows(store.read("released"), "id")
        ]

    assert send_and_get_released_ids([7, 8, 9, 10, 100]) == []
    assert send_and_get_released_ids([1, 2, 101], with_stops=True) == [
        1,
        2,
        7,
        8,
        9,
        10,
    ]
    assert send_and_get_released_ids([0, 102]) == [0, 1, 2, 7, 8, 9, 10]


def test_out_of_order_attempt_updates_run_progress(spark, tmp_path):
    runs_df = make_df(
        spark, [(1, START_TIME, 4, 2), (2, START_TIME, 1, 1)], schemas.FETCH_RUNS_SCHEMA
    )

    def start_job(responses_df, *paths):
        return monitors.start_run_progress(responses_df, runs_df, *paths)

    harness = StreamingJobHarness(
        spark, tmp_path, schemas.API_RESPONSES_SCHEMA, start_job
    )
    ok_response = make_response(0, 2, data=[1, 2], received_at=at(hours=9))
    idle_run = (2, 1, 0, 0, 0, None)
    assert collect_sorted_rows(
        harness.send([ok_response, make_response(1, 3, 503)]).read("progress")
    ) == [(1, 2, 1, 1, 2, None), idle_run]
    store = harness.send([ok_response, make_response(1, 4, None)], with_stops=True)
    assert collect_sorted_rows(store.read("progress")) == [
        (1, 2, 2, 1, 2, at(hours=9)),
        idle_run,
    ]
    assert collect_sorted_rows(
        harness.send([make_response(0, 1, 404)]).read("progress")
    ) == [(1, 2, 2, 0, 0, at(seconds=5)), idle_run]


def test_new_responses_can_retract_alerts_but_duplicates_cannot(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, schemas.API_RESPONSES_SCHEMA, monitors.start_error_alerts
    )
    responses = [
        make_response(page_no, status=status)
        for page_no, status in enumerate([None, 404, 503, 200, 200, 302])
    ]
    expected_alerts = [(at(minutes=minutes), 6, 3) for minutes in (-45, -30, -15, 0)]
    assert (
        collect_sorted_rows(harness.send(responses).read("alerts")) == expected_alerts
    )
    assert (
        collect_sorted_rows(harness.send(responses[3:], with_stops=True).read("alerts"))
        == expected_alerts
    )
    assert (
        collect_sorted_rows(
            harness.send([make_response(9, received_at=at(minutes=30))]).read("alerts")
        )
        == expected_alerts[:2]
    )


def make_email_events(email, *minute_offsets):
    return [
        {"seq": 0, "email": email, "fetched_at": at(minutes=offset)}
        for offset in minute_offsets
    ]


def test_late_record_merges_two_bursts(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, schemas.TYPED_RECORDS_SCHEMA, bursts.start_resend_bursts
    )
    initial_store = harness.send(
        make_email_events("a", 0, 30, 60, 120, 120, 120, 200)
        + make_email_events("b", 0, 30, 60.0001)
    )
    assert collect_sorted_rows(bursts.read_bursts(initial_store)) == [
        ("a", START_TIME, at(minutes=60), 3),
        ("a", at(hours=2), at(hours=2), 3),
    ]
    updated_store = harness.send(make_email_events("A", 90, -1), with_stops=True)
    assert collect_sorted_rows(bursts.read_bursts(updated_store)) == [
        ("a", at(minutes=-1), at(hours=2), 8)
    ]


def test_burst_detection_avoids_python_stateful_operators(spark, tmp_path, capsys):
    harness = StreamingJobHarness(
        spark, tmp_path, schemas.TYPED_RECORDS_SCHEMA, bursts.start_resend_bursts
    )
    store = harness.send(
        [row for n in range(1_000) for row in make_email_events(str(n), n)]
        + make_email_events("0", 1, 2)
    )
    assert collect_sorted_rows(bursts.read_bursts(store)) == [
        ("0", START_TIME, at(minutes=2), 3)
    ]
    harness.queries[0].explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "WithState" not in plan


def test_merges_overlapping_sessions_and_writes_only_changed_bursts(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, schemas.TYPED_RECORDS_SCHEMA, bursts.start_resend_bursts
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        harness.send(
            make_email_events(
                "a",
                *range(0, 300, 30),
                *range(1, 11),
                300,
                360,
                360,
                360,
                900,
                901,
                902,
            )
        )
    store = harness.send(make_email_events("a", 5, 100, 330, 600))
    _, latest_dir = store.folders("bursts")
    assert collect_sorted_rows(spark.read.parquet(latest_dir)) == [
        ("a", START_TIME, at(hours=6), 27),
        ("a", at(hours=6), at(hours=6), 0),
    ]
    assert collect_sorted_rows(
        bursts.read_bursts(store), "first_at", "record_count"
    ) == [(START_TIME, 27), (at(hours=15), 3)]


@pytest.mark.parametrize(
    "start_job, schema, table, row",
    [
        (
            bursts.start_resend_bursts,
            schemas.TYPED_RECORDS_SCHEMA,
            "bursts",
            lambda n: make_email_events(str(n % 100), 0)[0],
        ),
        (
            masked_rows.start_release_gate,
            schemas.PERSONS_SCHEMA,
            "released",
            lambda n: make_masked_row(n, city=str(n % 100)),
        ),
    ],
    ids=["bursts", "gate"],
)
def test_small_batch_does_not_read_or_rewrite_existing_output(
    spark, tmp_path, monkeypatch, start_job, schema, table, row
):
    harness = StreamingJobHarness(spark, tmp_path, schema, start_job)
    harness.send([row(n) for n in range(1_000)])
    monkeypatch.setattr(Store, "_read", None)
    _, latest_dir = harness.send([row(1_000)]).folders(table)
    (state_operator,) = harness.queries[0].lastProgress.stateOperators
    assert spark.read.parquet(latest_dir).count() == state_operator.numRowsUpdated == 1


def test_replay_runs_multiple_batches_and_sink_rejects_different_checkpoint(
    spark, tmp_path
):
    def run_replay(checkpoint_name):
        paths = str(tmp_path / "report"), str(tmp_path / checkpoint_name)
        history_df = make_persons_df(spark, [{}] * 60)
        replay_table(
            history_df,
            lambda stream_df: masked_rows.start_usage_report(
                stream_df, REPORT_CONFIG, *paths
            ),
        )

    run_replay("one")
    assert Store(spark, str(tmp_path / "report")).commit_no == 3
    scratch_entries = SharedPath(
        spark, scratch.allocate_scratch_folder(spark, "any").rpartition("/")[0]
    ).child_names()
    assert not any(name.startswith("replay") for name in scratch_entries)
    with pytest.raises(Exception, match="another checkpoint"):
        run_replay("other")
