"""REST API source. Executors send the requests and log every attempt as a row.

The API returns new records for each request, so the log is non-deterministic and cannot be recomputed. Write it
to storage before using it, as `maskline.plans.fetch` does.
"""

import sys
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from email.utils import mktime_tz, parsedate_tz
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from maskline import schemas

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ApiResponse(NamedTuple):
    """An HTTP response's status, body and Retry-After delay in seconds."""

    status: int
    body: str | None
    retry_after: float = 0.0


# Takes a request row and the attempt number. Raises OSError if no response is received.
Transport = Callable[[dict, int], ApiResponse]


@dataclass(frozen=True)
class RetryPolicy:
    """Retry limit and backoff for requests that receive no response or a status in `statuses`."""

    retries: int = 3
    backoff_seconds: float = 0.3
    statuses: tuple[int, ...] = (500, 502, 503, 504)
    longest_wait_seconds: float = 300.0

    @property
    def attempts(self) -> int:
        return self.retries + 1

    def pause_before(self, attempt: int, retry_after: float = 0.0) -> float:
        """Return the delay in seconds before `attempt`.

        A positive `retry_after` is honored up to `longest_wait_seconds`. Otherwise, the first retry is immediate
        and later retries use exponential backoff.
        """
        if retry_after > 0:
            return min(retry_after, self.longest_wait_seconds)
        return self.backoff_seconds * 2 ** (attempt - 2) if attempt > 2 else 0.0


@dataclass(frozen=True)
class HttpTransport:
    """Transport that sends GET requests to `url`. Set `page_parameter` if the endpoint requires a page number."""

    url: str
    timeout_seconds: float = 30.0
    quantity_parameter: str = "_quantity"
    page_parameter: str | None = None

    def __call__(self, request: dict, attempt: int) -> ApiResponse:
        query_params = {self.quantity_parameter: request["quantity"]}
        if self.page_parameter:
            query_params[self.page_parameter] = request["page_no"]
        request_url = (
            self.url + ("&" if "?" in self.url else "?") + urlencode(query_params)
        )
        try:
            response = urlopen(request_url, timeout=self.timeout_seconds)
        except HTTPError as error:
            response = error
        with response:
            body = response.read().decode("utf-8-sig", errors="replace")
            # Responses from file: URLs, used to serve saved pages, have no status code.
            return ApiResponse(
                response.status or 200,
                body,
                _parse_retry_after(response.headers.get("Retry-After", "")),
            )


def _parse_retry_after(retry_after: str) -> float:
    """Parse a Retry-After header (seconds or an HTTP date) into a delay in seconds, or 0 if it is invalid."""
    if retry_after.strip().isdecimal():
        return float(retry_after)
    retry_at = parsedate_tz(retry_after)
    return max(mktime_tz(retry_at) - time.time(), 0.0) if retry_at else 0.0


def send_with_retries(
    request: dict, transport: Transport, retry_policy: RetryPolicy
) -> Iterator[dict]:
    """Send a request until its response is non-retryable or retries are exhausted, yielding a log row per attempt."""
    retry_after = 0.0
    for attempt in range(1, retry_policy.attempts + 1):
        time.sleep(retry_policy.pause_before(attempt, retry_after))
        start_time = time.monotonic()
        try:
            status, body, retry_after = transport(request, attempt)
            result = {
                "http_status": status,
                "body": body,
                "elapsed_ms": int(1000 * (time.monotonic() - start_time)),
            }
        except (OSError, HTTPException) as error:
            status, retry_after, result = (
                None,
                0.0,
                {"error_text": f"{type(error).__name__}: {error}"},
            )
        yield {
            "run_id": request["run_id"],
            "page_no": request["page_no"],
            "attempt": attempt,
            "received_at": datetime.now(timezone.utc),
            **result,
        }
        if status is not None and status not in retry_policy.statuses:
            return


def send_requests(
    requests: DataFrame,
    transport: Transport,
    retry_policy: RetryPolicy = RetryPolicy(),
    concurrency: int = 5,
) -> DataFrame:
    """Return the response log for `requests`. Each of the `concurrency` tasks has one request in flight at a time."""
    schema = StructType.fromDDL(schemas.API_RESPONSES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    list(send_with_retries(request, transport, retry_policy)),
                    arrow_schema,
                )

    return requests.repartition(concurrency, "run_id", "page_no").mapInArrow(
        fetch_partition, schema
    )
