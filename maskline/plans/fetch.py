"""Plan and send the requests for a set of runs, and write the delivered pages to the landing zone."""

import logging
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskline.functions.counts import total
from maskline.operators.ordering import with_global_row_number
from maskline.operators.pages import (
    REQUEST_KEY,
    plan_requests,
    planned_pages,
    get_request_outcomes,
)
from maskline.sources.rest import RetryPolicy, Transport, send_requests
from maskline.sources.scratch import passing_table
from maskline.sources.store import Store

logger = logging.getLogger(__name__)

OUTCOME_COLUMNS = (
    "run_id",
    "page_no",
    "quantity",
    "outcome",
    "attempts",
    "record_count",
)


@dataclass(frozen=True)
class RequestBatch:
    """Requests whose results are committed together. Their run ids range from `first_run` to `last_run`."""

    requests: DataFrame
    first_run: int | None
    last_run: int | None


@dataclass(frozen=True)
class ResponseSource:
    """A provider of each batch's response log (`log_of`), with the maximum requests per batch (`wave_size`)."""

    log_of: Callable[[RequestBatch], AbstractContextManager[DataFrame]]
    wave_size: int


class NoPagesDeliveredError(RuntimeError):
    """Raised when every page request failed, since a load would only empty the table."""


def create_live_source(
    transport: Transport,
    retry: RetryPolicy = RetryPolicy(),
    concurrency: int = 5,
    wave_size: int | None = None,
) -> ResponseSource:
    """Create a source that sends `concurrency` requests at a time. The batch size defaults to twice that.

    Responses are not reproducible, so each task persists its own before any shuffle.
    """

    def open_response_log(batch: RequestBatch) -> AbstractContextManager[DataFrame]:
        return passing_table(
            send_requests(batch.requests, transport, retry, concurrency)
        )

    return ResponseSource(open_response_log, wave_size or 2 * concurrency)


def create_replay_source(
    responses: DataFrame, wave_size: int = 1_000_000
) -> ResponseSource:
    """Create a source that replays an existing response log. Each batch reads only its own range of runs."""

    def open_response_log(batch: RequestBatch) -> AbstractContextManager[DataFrame]:
        return nullcontext(
            responses.filter(F.col("run_id").between(batch.first_run, batch.last_run))
        )

    return ResponseSource(open_response_log, wave_size)


def fetch(
    runs: DataFrame,
    source: ResponseSource,
    landing: str,
    retry: RetryPolicy = RetryPolicy(),
) -> Store:
    """Fetch every page of `runs` that is not yet in the `landing` folder. A failed page does not stop the others.

    Requests are sent in bounded batches, each committed before the next starts, so an interruption loses at most one
    batch. A rerun sends only the requests that have not delivered a page.
    """
    store = Store(runs.sparkSession, landing)
    pending = plan_requests(runs)
    if "requests" in store:
        pending = pending.join(read_landed_pages(store), list(REQUEST_KEY), "anti")
    for batch in _iter_request_batches(runs, pending, source.wave_size):
        is_landed = F.col("outcome") == "delivered"
        landing_cols = {
            "landed": is_landed,
            "body": F.when(is_landed, F.col("body")),
            "wave_no": F.lit(store.commit_no + 1),
        }
        with source.log_of(batch) as response_log:
            outcomes = get_request_outcomes(
                batch.requests, response_log, retry
            ).withColumns(landing_cols)
            store.append("requests", outcomes, partition_by=["landed"])
            store.commit()
        logger.info("Landed wave %d in %s", store.commit_no, landing)
    return store


def read_landed_pages(landing: Store) -> DataFrame:
    """Return one row per delivered page, in the response log format that a load expects."""
    return landing.read("requests").filter("landed")


def read_fetch_outcomes(landing: Store) -> DataFrame:
    """Return each request's outcome from the latest batch that sent it."""
    latest = F.max_by(F.struct(*OUTCOME_COLUMNS[len(REQUEST_KEY) :]), "wave_no")
    return (
        landing.read("requests")
        .groupBy(*REQUEST_KEY)
        .agg(latest.alias("last"))
        .select(*REQUEST_KEY, "last.*")
    )


def lost_pages(landing: Store) -> DataFrame:
    """Return the requests that have not delivered a page yet, with the failure reason in `outcome`."""
    return read_fetch_outcomes(landing).filter(F.col("outcome") != "delivered")


def require_landed_pages(landing: Store) -> DataFrame:
    """Like `read_landed_pages`, but raise `NoPagesDeliveredError` if requests were made and all of them failed."""
    pages = read_landed_pages(landing)
    if pages.isEmpty() and not landing.read("requests").isEmpty():
        raise NoPagesDeliveredError(
            f"No page was delivered; the outcomes are in {landing.location}"
        )
    return pages


def _iter_request_batches(
    runs: DataFrame, pending: DataFrame, batch_size: int
) -> Iterator[RequestBatch]:
    """Yield pending requests in order, `batch_size` at a time. Always yields at least one batch, possibly empty."""
    run_range_aggs = F.min("run_id"), F.max("run_id")
    planned_count, *run_range = runs.agg(
        total(planned_pages()), *run_range_aggs
    ).first()
    if planned_count <= batch_size:
        yield RequestBatch(pending, *run_range)
        return
    with passing_table(
        with_global_row_number(pending, REQUEST_KEY, "place", start=0)
    ) as queue:
        for offset in range(0, max(queue.count(), 1), batch_size):
            requests = queue.filter(
                F.col("place").between(offset, offset + batch_size - 1)
            ).drop("place")
            yield RequestBatch(requests, *requests.agg(*run_range_aggs).first())
