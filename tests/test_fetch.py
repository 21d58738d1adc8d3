"""Planning, sending and landing requests. No test uses the network; all answers are made up for the tests."""

import io
import json
import time
from email.utils import formatdate
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest

from maskline import schemas
from maskline.operators import pages
from maskline.plans import fetch
from maskline.queries import loads, loads_sql
from maskline.queries.records import unwrap_pages
from maskline.session import session_settings
from maskline.sources import rest
from maskline.sources.rest import ApiResponse, HttpTransport, RetryPolicy
from maskline.sources.tables import read_table
from tests.builders import START_TIME, at, make_df, make_response, write_tables
from tests.comparison import assert_matches_sql, run_duckdb_query, collect_sorted_rows
from tests.stops import stop_at_commit

NO_BACKOFF = RetryPolicy(backoff_seconds=0)


def make_runs_df(spark, *sizes):
    return make_df(
        spark,
        [(run_id, START_TIME, *size) for run_id, size in enumerate(sizes, 1)],
        schemas.FETCH_RUNS_SCHEMA,
    )


def make_stub_transport(statuses: dict[int, list], marker: str = "first"):
    """Build a source whose stub transport returns each page's statuses in attempt order; None simulates a timeout."""

    def transport(request, attempt):
        status = statuses[request["page_no"]][attempt - 1]
        if status is None:
            raise TimeoutError("no answer")
        return ApiResponse(
            status,
            json.dumps(
                {"data": [marker] * request["quantity"]} if status != 204 else {}
            ),
        )

    return fetch.create_live_source(transport, NO_BACKOFF)


def test_last_page_requests_remaining_quantity(spark):
    requests_df = pages.plan_requests(
        make_runs_df(spark, (120, 50), (0, 50), (5, 0), (-1, 5), (50, 50))
    )
    assert collect_sorted_rows(requests_df) == [
        (1, 0, 50),
        (1, 1, 50),
        (1, 2, 20),
        (5, 0, 50),
    ]


def test_plans_all_pages_of_multi_block_run(spark):
    requests = collect_sorted_rows(
        pages.plan_requests(make_runs_df(spark, (25_000 * 10**6 + 1, 10**6))),
        "page_no",
        "quantity",
    )
    assert requests == [*((page_no, 10**6) for page_no in range(25_000)), (25_000, 1)]


def test_retries_back_off():
    assert [RetryPolicy().pause_before(attempt) for attempt in (1, 2, 3, 4)] == [
        0,
        0,
        0.6,
        1.2,
    ]


def test_fetch_retries_requests_and_continues_past_failed_pages(spark, tmp_path):
    source = make_stub_transport(
        {
            0: [200],
            1: [503, None, 200],
            2: [500, 502, 503, 504, 200],
            3: [404, 200],
            4: [204],
        }
    )
    landing = fetch.fetch(make_runs_df(spark, (10, 2)), source, str(tmp_path))
    assert collect_sorted_rows(
        fetch.read_fetch_outcomes(landing),
        "page_no",
        "outcome",
        "attempts",
        "record_count",
    ) == [
        (0, "delivered", 1, 2),
        (1, "delivered", 3, 2),
        (2, "exhausted", 4, 0),
        (3, "refused", 1, 0),
        (4, "bad_body", 1, 0),
    ]
    assert collect_sorted_rows(fetch.lost_pages(landing), "page_no") == [
        (2,),
        (3,),
        (4,),
    ]
    assert pages.explode_pages(fetch.require_landed_pages(landing)).count() == 4


def test_rerun_fetches_only_missing_pages(spark, tmp_path):
    runs_df = make_runs_df(spark, (2, 1))
    fetch.fetch(runs_df, make_stub_transport({0: [200], 1: [404]}), str(tmp_path))
    landing = fetch.fetch(
        runs_df, make_stub_transport({1: [200]}, "second"), str(tmp_path)
    )
    assert collect_sorted_rows(
        pages.explode_pages(fetch.read_landed_pages(landing)), "page_no", "record"
    ) == [(0, '"first"'), (1, '"second"')]
    assert fetch.lost_pages(landing).isEmpty()


def test_interrupted_fetch_keeps_committed_batches(spark, tmp_path):
    runs_df = make_runs_df(spark, (20, 1))
    ok_statuses = dict.fromkeys(range(20), [200])
    with stop_at_commit(str(tmp_path), after_committing=True):
        fetch.fetch(runs_df, make_stub_transport(ok_statuses), str(tmp_path))
    landing = fetch.fetch(
        runs_df, make_stub_transport(ok_statuses, "second"), str(tmp_path)
    )
    assert collect_sorted_rows(fetch.read_landed_pages(landing), "page_no") == [
        (page_no,) for page_no in range(20)
    ]
    assert set(
        collect_sorted_rows(
            pages.explode_pages(fetch.read_landed_pages(landing)), "record"
        )
    ) == {('"first"',), ('"second"',)}


def test_interrupted_fetch_repeats_at_most_ten_requests_by_default(spark, tmp_path):
    call_log = tmp_path / "calls"
    recovery_marker = tmp_path / "outage over"

    def transport(request, attempt):
        if request["page_no"] == 26 and not recovery_marker.exists():
            raise RuntimeError("stopped by the test")
        with call_log.open("a") as log:
            log.write(".")
        return ApiResponse(200, '{"data": [1]}')

    fetch_args = (
        make_runs_df(spark, (30, 1)),
        fetch.create_live_source(transport),
        str(tmp_path / "landing"),
    )
    with pytest.raises(Exception, match="stopped by the test"):
        fetch.fetch(*fetch_args)
    recovery_marker.touch()
    assert fetch.read_landed_pages(fetch.fetch(*fetch_args)).count() == 30
    assert 30 <= len(call_log.read_text()) < 40


def test_replay_in_multiple_batches_gives_same_outcomes(spark, medium_dir, tmp_path):
    source = fetch.create_replay_source(
        read_table(spark, medium_dir, "api_responses"), wave_size=80
    )
    landing = fetch.fetch(
        read_table(spark, medium_dir, "fetch_runs"), source, str(tmp_path)
    )
    assert landing.commit_no > 1
    assert_matches_sql(
        fetch.read_fetch_outcomes(landing), loads_sql.REQUEST_OUTCOMES, medium_dir
    )


def test_live_query_uses_configured_source_url(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"fetch_runs": [(7, START_TIME, 4, 2)]})
    (tmp_path / "people?_quantity=2").write_text('{"data": [1, 2]}')
    with session_settings(
        spark, {"spark.maskline.source.url": f"file://{tmp_path}/people"}
    ):
        assert collect_sorted_rows(loads.fetch_live_pages(spark, data_dir)) == [
            (7, n, 2, "delivered", 1, 2) for n in (0, 1)
        ]
    with pytest.raises(ValueError, match="source.url"):
        loads.fetch_live_pages(spark, data_dir)


def test_retries_respect_retry_after_header(monkeypatch):
    retry_after_values = iter(
        ["7", formatdate(time.time() + 60, usegmt=True), "86400", "soon", ""]
    )
    delays = []

    def raise_http_error(url, timeout):
        raise HTTPError(
            url, 503, "busy", {"Retry-After": next(retry_after_values)}, io.BytesIO()
        )

    monkeypatch.setattr(rest, "urlopen", raise_http_error)
    monkeypatch.setattr(
        rest,
        "time",
        SimpleNamespace(sleep=delays.append, time=time.time, monotonic=time.monotonic),
    )
    request = {"run_id": 1, "page_no": 0, "quantity": 1}
    list(
        rest.send_with_retries(
            request, HttpTransport("https://people.example"), RetryPolicy(retries=4)
        )
    )
    assert delays == [0, 7, pytest.approx(60, abs=2), 300, 2.4]


def test_require_landed_pages_raises_when_all_pages_fail(spark, tmp_path):
    with pytest.raises(fetch.NoPagesDeliveredError):
        fetch.require_landed_pages(
            fetch.fetch(
                make_runs_df(spark, (1, 1)),
                make_stub_transport({0: [403]}),
                str(tmp_path),
            )
        )


def test_http_transport_sends_parameters_and_returns_error_responses(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 503, "busy", {}, io.BytesIO(f"{url} {timeout}".encode()))

    monkeypatch.setattr(rest, "urlopen", raise_http_error)
    transport = HttpTransport(
        "https://people.example/api?locale=de", 2, page_parameter="page"
    )
    response = transport({"page_no": 3, "quantity": 50}, 1)
    assert response == (
        503,
        "https://people.example/api?locale=de&_quantity=50&page=3 2",
        0,
    )


def test_records_are_numbered_by_arrival_of_first_terminal_response(spark):
    responses = [
        make_response(0, 1, 503, ["in an error body"]),
        make_response(0, 2, data=[{"a": 7.0}, None], received_at=at(hours=2)),
        make_response(0, 3, data=["after the final answer"]),
        make_response(1, 5, data=["beyond the retries"]),
        *[make_response(2, data=['{"a": 1}'], received_at=at(hours=1))] * 2,
    ]
    records_df = pages.explode_pages_with_arrival_no(
        make_df(spark, responses, schemas.API_RESPONSES_SCHEMA)
    )
    assert collect_sorted_rows(
        records_df, "arrival_no", "page_no", "record_pos", "json_type", "record"
    ) == [
        (1, 2, 0, "string", json.dumps('{"a": 1}')),
        (2, 0, 0, "object", '{"a":7.0}'),
        (3, 0, 1, "null", "null"),
    ]


def test_exploded_records_match_source_array_elements(spark, awkward_dir):
    bodies = {}
    for row in run_duckdb_query(
        "SELECT * FROM api_responses ORDER BY attempt DESC", awkward_dir
    ).to_pylist():
        if row["attempt"] >= 1 and row["http_status"] not in (
            None,
            *RetryPolicy().statuses,
        ):
            bodies[row["run_id"], row["page_no"]] = row["body"]
    records = collect_sorted_rows(
        unwrap_pages(spark, awkward_dir), "run_id", "page_no", "record_pos", "record"
    )
    assert len(records) > 100
    for run_id, page_no, position, record in records:
        assert json.dumps(json.loads(record)) == json.dumps(
            json.loads(bodies[run_id, page_no])["data"][position]
        )
