"""Tracing records to their fates and stored ids. All people here are made up for the tests."""

from hashlib import sha256

import pytest

from maskline import schemas
from maskline.operators import pages
from maskline.operators.screening import trace_record_outcomes
from maskline.queries.records import record_lineage
from maskline.session import session_settings
from maskline.sources.rest import RetryPolicy
from tests.builders import make_df, make_person, make_response, write_tables
from tests.comparison import collect_sorted_rows
from tests.shuffles import measure_shuffle

SCREENED_SCHEMA = "seq bigint, verdict string, identity binary"


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    """Disable auto-broadcast joins and AQE partition coalescing so small inputs stay spread across partitions."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


def identity(number: int) -> bytes:
    return sha256(str(number).encode()).digest()


def test_ids_follow_arrival_order_for_unique_and_duplicate_identities(spark):
    rows = [
        (seq, "valid", identity(number))
        for seq, number in enumerate([7, 3, 7, 5, 1, 5, 7])
    ]
    assert collect_sorted_rows(
        trace_record_outcomes(
            make_df(spark, [*rows[::-1], (7, "bad_email", None)], SCREENED_SCHEMA),
            ["seq"],
        )
    ) == [
        (0, "stored", 1),
        (1, "stored", 2),
        (2, "duplicate", 1),
        (3, "stored", 3),
        (4, "stored", 4),
        (5, "duplicate", 3),
        (6, "duplicate", 1),
        (7, "bad_email", None),
    ]


def test_lineage_includes_null_keys_and_duplicate_rows(spark):
    null_key_rows = [
        (None, "valid", identity(0)),
        (1, "valid", None),
        (2, "valid", None),
    ]
    duplicate_rows = [(3, "valid", identity(3)), (4, "malformed", None)] * 2
    assert collect_sorted_rows(
        trace_record_outcomes(
            make_df(spark, null_key_rows + duplicate_rows, SCREENED_SCHEMA), ["seq"]
        )
    ) == [
        (None, "stored", 1),
        (1, "stored", 2),
        (2, "duplicate", 2),
        *[(3, "stored", 3)] * 2,
        *[(4, "malformed", None)] * 2,
    ]


def test_empty_input_returns_empty_lineage(spark):
    assert (
        collect_sorted_rows(
            trace_record_outcomes(make_df(spark, [], SCREENED_SCHEMA), ["seq"])
        )
        == []
    )


def test_unique_identities_skip_id_lookup_shuffle(spark):
    screened_df = make_df(
        spark,
        [(seq, "valid", identity(seq % 1_900)) for seq in range(2_000)],
        SCREENED_SCHEMA,
    )
    metrics = measure_shuffle(
        spark, lambda: trace_record_outcomes(screened_df, ["seq"])
    )
    assert metrics.rows_read == metrics.rows_written < 3.5 * 2_000


def test_hot_identity_does_not_cause_task_skew(spark):
    screened_df = make_df(
        spark,
        [(seq, "valid", identity(max(seq, 1_500))) for seq in range(2_000)],
        SCREENED_SCHEMA,
    )
    assert (
        measure_shuffle(
            spark, lambda: trace_record_outcomes(screened_df, ["seq"])
        ).most_rows_in_a_task
        < 750
    )


@pytest.mark.parametrize(
    "retry",
    [RetryPolicy(), RetryPolicy(retries=1, statuses=(202, 503))],
    ids=["usual", "own"],
)
def test_explode_pages_selects_same_attempts_with_condense(spark, retry):
    first_attempts = [
        make_response(0, data=["a", None]),
        make_response(1, data=[]),
        make_response(2, status=404, data=["a"]),
        make_response(3, status=503, data=["a"]),
        make_response(4, status=None),
        make_response(5, status=202, data=["a"]),
        # This body is intentionally truncated.
        make_response(6, body='{"data": ["a", "b'),
        make_response(7, body=None),
        make_response(8, attempt=0, data=["a"]),
        make_response(9, data=["a"]) | {"attempt": None},
    ]
    second_attempts = [
        make_response(page_no, attempt=2, data=["x", "y", "z"]) for page_no in range(10)
    ]
    later_attempts = [
        make_response(10, attempt=4, data=["a"]),
        make_response(11, attempt=5, data=["a"]),
    ]
    null_key_responses = [
        make_response(12, data=["a"]) | {column: None}
        for column in ("run_id", "page_no", "received_at")
    ]
    responses_df = make_df(
        spark,
        (second_attempts + first_attempts + later_attempts + null_key_responses) * 2,
        schemas.API_RESPONSES_SCHEMA,
    )
    projected_df = pages.explode_pages(
        responses_df,
        retry,
        condense=lambda elements_df, passthrough_cols: elements_df.select(
            *passthrough_cols, "record"
        ),
    )
    assert (
        collect_sorted_rows(projected_df)
        == collect_sorted_rows(
            pages.explode_pages(responses_df, retry), *pages.ARRIVAL_ORDER, "record"
        )
        != []
    )


def test_repeated_pages_and_ignored_attempts_do_not_create_duplicates(spark, tmp_path):
    ada = make_person()
    bo = make_person(firstname="Bo")
    responses = [
        make_response(0, data=[ada, None]),
        make_response(0, attempt=2, data=[ada, ada, bo]),
        make_response(5, data=[bo, ada]),
    ]
    assert collect_sorted_rows(
        record_lineage(spark, write_tables(tmp_path, {"api_responses": responses * 2}))
    ) == [
        (1, 0, 0, "stored", 1),
        (1, 0, 1, "not_object", None),
        (1, 5, 0, "stored", 2),
        (1, 5, 1, "duplicate", 1),
    ]


def test_record_payloads_are_not_shuffled(spark, tmp_path):
    image = b"".join(map(identity, range(2_000))).hex()
    responses = [
        make_response(0, data=[make_person(image=image)]),
        make_response(1, data=[make_person(email="nobody", image=image)]),
    ]
    data_dir = write_tables(tmp_path, {"api_responses": responses})
    assert (
        measure_shuffle(spark, lambda: record_lineage(spark, data_dir)).bytes_written
        < len(image) / 10
    )


def test_pages_are_deduplicated_before_records_are_shuffled(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"api_responses": [make_response(0, data=[make_person()])] * 1_000}
    )
    assert (
        measure_shuffle(spark, lambda: record_lineage(spark, data_dir)).rows_written
        < 100
    )
