"""Streaming monitors for the source: fetch run progress and error rate alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from maskline.functions.counts import total
from maskline.operators import pages
from maskline.session import run_concurrently
from maskline.sources.rest import RetryPolicy
from maskline.sources.store import Store
from maskline.streaming.plumbing import deduplicate_stream, start_store_sink


def start_run_progress(
    responses: DataFrame,
    runs: DataFrame,
    location: str,
    checkpoint: str,
    retry: RetryPolicy = RetryPolicy(),
) -> list[StreamingQuery]:
    """Maintain one row per run in the `progress` table, from a response log with out-of-order and duplicate rows.

    Response bodies are parsed once, on arrival, and only their record counts are stored in `attempts`. A late attempt
    can change a request's outcome, so the runs affected by a batch are re-aggregated from that table.
    """
    columns = (
        *pages.REQUEST_KEY,
        "attempt",
        "received_at",
        "http_status",
        "record_count",
    )
    attempts = pages.with_record_count(responses).select(*columns)

    def update_progress(batch_df: DataFrame, store: Store) -> None:
        affected_runs, run_attempts = runs, batch_df
        if "progress" in store:
            run_ids = batch_df.select("run_id").distinct()
            min_run_id, max_run_id = run_ids.agg(
                F.min("run_id"), F.max("run_id")
            ).first()
            # The range predicate lets the scans skip files that contain only old runs.
            affected_runs, previous_attempts = (
                df.filter(F.col("run_id").between(min_run_id, max_run_id)).join(
                    run_ids, "run_id", "semi"
                )
                for df in (runs, store.read("attempts"))
            )
            run_attempts = batch_df.unionByName(previous_attempts)
        run_concurrently(
            store.spark,
            lambda: store.append("attempts", batch_df),
            lambda: store.upsert(
                "progress",
                run_progress(affected_runs, run_attempts, retry),
                key=["run_id"],
            ),
        )

    return [start_store_sink(attempts, "append", location, checkpoint, update_progress)]


def run_progress(runs: DataFrame, attempts: DataFrame, retry: RetryPolicy) -> DataFrame:
    """Count planned, settled and delivered pages per run. Settled means a non-retryable response or no retries left."""
    terminal_attempts = attempts.filter(
        ~pages.is_retryable(retry) | (F.col("attempt") == retry.attempts)
    )
    settled_requests = pages.filter_planned_attempts(
        pages.select_effective_attempts(terminal_attempts, retry), runs
    )
    run_plans = runs.select("run_id", pages.planned_pages().alias("planned_pages"))
    planned_count = total("planned_pages")
    settled_count = F.count("page_no")
    return (
        settled_requests.unionByName(run_plans, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            planned_count.alias("planned_pages"),
            settled_count.alias("settled_pages"),
            F.count("record_count").alias("delivered_pages"),
            total("record_count").alias("record_count"),
            F.when(settled_count == planned_count, F.max("received_at")).alias(
                "completed_at"
            ),
        )
    )


def start_error_alerts(
    responses: DataFrame, location: str, checkpoint: str, min_attempts: int = 5
) -> list[StreamingQuery]:
    """Maintain the `alerts` table of one-hour windows, sliding every 15 minutes, with a failure rate of at least 50%.

    An alert is retracted if later rows bring the failure rate below the threshold.
    """
    is_failed = F.coalesce(F.col("http_status") >= 400, F.lit(True))
    attempts = deduplicate_stream(
        responses.select(
            *pages.REQUEST_KEY, "attempt", "received_at", is_failed.alias("failed")
        )
    )

    def update_windows(batch_df: DataFrame, store: Store) -> None:
        windows = batch_df.select(
            F.window("received_at", "60 minutes", "15 minutes")["start"].alias(
                "window_start"
            ),
            F.lit(1).alias("attempt_count"),
            F.col("failed").cast("int").alias("failed_count"),
        )
        if "windows" in store:
            windows = windows.unionByName(store.read("windows"))
        sums = (F.sum(name).alias(name) for name in ("attempt_count", "failed_count"))
        store.replace("windows", windows.groupBy("window_start").agg(*sums))
        attempt_count = F.col("attempt_count")
        failed_count = F.col("failed_count")
        store.replace(
            "alerts",
            store.read("windows").filter(
                (attempt_count >= min_attempts) & (2 * failed_count >= attempt_count)
            ),
        )

    return [start_store_sink(attempts, "update", location, checkpoint, update_windows)]
