"""Plan paginated requests, resolve their logged attempts, and extract records from the responses."""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskline.functions import json_values as J
from maskline.functions.counts import integer_divide
from maskline.operators.ordering import with_running_total
from maskline.operators.ranking import first_row_per_group, top_n_with_ties
from maskline.sources.rest import RetryPolicy
from maskline.sources.scratch import stash

REQUEST_KEY = ("run_id", "page_no")

# Sort key that defines the arrival order of fetched records.
ARRIVAL_ORDER = ("received_at", "run_id", "page_no", "record_pos")

# Maps each exploded element to a much smaller row, passing through the named columns.
ElementTransform = Callable[[DataFrame, Sequence[str]], DataFrame]

_PAGES_PER_BLOCK = 10_000


def planned_pages() -> Column:
    """Return the number of requests needed to fetch `total_quantity` records in pages of `chunk_size`."""
    total_quantity = F.col("total_quantity")
    chunk_size = F.col("chunk_size")
    return F.when(
        (total_quantity >= 1) & (chunk_size >= 1),
        integer_divide(total_quantity - 1, chunk_size) + 1,
    ).otherwise(0)


def plan_requests(runs: DataFrame) -> DataFrame:
    """Return one row per request of each run: `run_id`, zero-based `page_no`, and the `quantity` to request.

    Runs are first split into blocks of pages, so planning a very large run is distributed across tasks.
    """
    last_page = F.col("last_page")
    block_start = F.col("first_of_block")
    blocks = (
        runs.withColumn("last_page", planned_pages() - 1)
        .filter(last_page >= 0)
        .withColumn(
            "first_of_block",
            F.explode(F.sequence(F.lit(0), last_page, F.lit(_PAGES_PER_BLOCK))),
        )
        .repartition(
            runs.sparkSession.sparkContext.defaultParallelism,
            "run_id",
            "first_of_block",
        )
    )
    block_end = F.least(block_start + _PAGES_PER_BLOCK - 1, last_page)
    pages = blocks.withColumn("page_no", F.explode(F.sequence(block_start, block_end)))
    quantity = F.least(
        "chunk_size", F.col("total_quantity") - F.col("page_no") * F.col("chunk_size")
    )
    return pages.select(
        "run_id", F.col("page_no").cast("int"), quantity.cast("int").alias("quantity")
    )


def filter_planned_attempts(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep only the attempts that match a request planned for `runs`."""
    # Force a sort-merge join: Spark estimates the plan's size from `runs` and would broadcast it at any page count.
    return attempts.join(plan_requests(runs).hint("merge"), list(REQUEST_KEY), "semi")


def is_retryable(retry: RetryPolicy) -> Column:
    """Return whether an attempt got no response or a retryable HTTP status."""
    return F.col("http_status").isNull() | F.col("http_status").isin(*retry.statuses)


def select_effective_attempts(
    attempts: DataFrame, retry: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return each request's effective attempt: the first non-retryable one, or else the last one made.

    Attempts beyond the retry limit are ignored and duplicate rows count once. This can be applied incrementally:
    running it on its own output plus new attempts gives the same result as running it on all attempts.
    """
    eligible = attempts.filter(F.col("attempt").between(1, retry.attempts))
    retryable = is_retryable(retry)
    return first_row_per_group(
        eligible,
        REQUEST_KEY,
        [retryable, F.when(retryable, -F.col("attempt")).otherwise(F.col("attempt"))],
    )


@cache
def delivered_elements() -> Column:
    """Return the marked elements (see `json_values`) of an attempt's `data` array, or null if it delivered no page."""
    return J.parse_array_member(
        F.when(F.col("http_status") < 400, F.col("body")), "data"
    )


def with_record_count(attempts: DataFrame) -> DataFrame:
    """Add `record_count`, which is null if the attempt delivered no page."""
    return attempts.withColumn("record_count", F.array_size(delivered_elements()))


def get_request_outcomes(
    requests: DataFrame, attempts: DataFrame, retry: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return each planned request with its effective attempt, `outcome`, number of `attempts` and `record_count`."""
    effective_attempts = select_effective_attempts(attempts, retry).hint("merge")
    joined = with_record_count(
        requests.join(effective_attempts, list(REQUEST_KEY), "left")
    )
    outcome = (
        F.when(F.col("attempt").isNull(), "unanswered")
        .when(is_retryable(retry), "exhausted")
        .when(F.col("http_status") >= 400, "refused")
        .when(F.col("record_count").isNull(), "bad_body")
        .otherwise("delivered")
    )
    return joined.withColumns(
        {
            "outcome": outcome,
            "attempts": F.coalesce("attempt", F.lit(0)),
            "record_count": F.coalesce("record_count", F.lit(0)).cast("long"),
        }
    )


def get_final_responses(
    attempts: DataFrame, retry: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return the effective attempt of each request that got a non-retryable response."""
    return select_effective_attempts(attempts.filter(~is_retryable(retry)), retry)


def explode_pages(
    attempts: DataFrame,
    retry: RetryPolicy = RetryPolicy(),
    condense: ElementTransform | None = None,
) -> DataFrame:
    """Explode delivered pages into one row per marked `element`, with `ARRIVAL_ORDER`, `json_type` and `record` text.

    If `condense` is given, its output is returned instead and is shuffled in place of the response bodies. It runs
    map-side, so every copy of a page delivered or logged more than once is parsed, though the page still counts once.
    """
    if condense is not None:
        return _transform_page_elements(attempts, retry, condense)
    return _explode_elements(get_final_responses(attempts, retry), delivered_elements())


def explode_pages_with_arrival_no(
    attempts: DataFrame, retry: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Like `explode_pages`, but add a one-based `arrival_no`. Only per-page counts are sorted, not the records."""
    responses = get_final_responses(attempts, retry).select(
        *REQUEST_KEY, "received_at", delivered_elements().alias("elements")
    )
    pages = stash(responses).filter(F.size("elements") > 0)
    page_sizes = pages.select(*ARRIVAL_ORDER[:-1], F.size("elements").alias("size"))
    offsets = with_running_total(
        page_sizes, ARRIVAL_ORDER[:-1], "size", "records_before"
    ).select(*REQUEST_KEY, "records_before")
    records = _explode_elements(
        pages.join(offsets, list(REQUEST_KEY)), F.col("elements"), ["records_before"]
    )
    return records.withColumn(
        "arrival_no", F.col("records_before") + F.col("record_pos") + 1
    ).drop("records_before")


def _explode_elements(
    pages: DataFrame, elements: Column, keep_cols: Sequence[str] = ()
) -> DataFrame:
    exploded = pages.select(
        *ARRIVAL_ORDER[:-1],
        *keep_cols,
        F.posexplode(elements).alias("record_pos", "element"),
    )
    element = F.col("element")
    return exploded.withColumns(
        {"json_type": J.json_type(element), "record": J.json_text(element)}
    )


def _transform_page_elements(
    attempts: DataFrame, retry: RetryPolicy, condense: ElementTransform
) -> DataFrame:
    """Transform the elements of every candidate attempt, then keep one logged copy of each effective attempt."""
    candidates = attempts.filter(
        F.col("attempt").between(1, retry.attempts) & ~is_retryable(retry)
    )
    candidates = candidates.withColumn("_log_row", F.monotonically_increasing_id())
    lineage_cols = ["attempt", "_log_row"]
    records = condense(
        _explode_elements(candidates, delivered_elements(), lineage_cols),
        [*ARRIVAL_ORDER, *lineage_cols],
    )
    # Add a placeholder row per effective attempt so it outranks later attempts even if it returned no records.
    records = records.unionByName(
        get_final_responses(attempts, retry).select(*REQUEST_KEY, "attempt"),
        allowMissingColumns=True,
    )
    effective_records = top_n_with_ties(
        records, REQUEST_KEY, ["attempt", F.asc_nulls_last("_log_row")], 1, "_rank"
    )
    return effective_records.filter(F.col("_log_row").isNotNull()).drop(
        *lineage_cols, "_rank"
    )
