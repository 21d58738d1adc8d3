"""Source API health metrics and fetch run reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maskline.functions.counts import total
from maskline.functions.evaluation import evaluate_once
from maskline.functions.times import utc_hour
from maskline.operators import pages
from maskline.operators.cleaning import standardize
from maskline.operators.decoding import decode_elements
from maskline.operators.duplicates import record_fingerprint
from maskline.operators.validation import is_valid, validate_for_load
from maskline.sources.rest import RetryPolicy


def compute_hourly_health(
    responses: DataFrame, retry_policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Compute attempts, retries, failures and exact latency percentiles per UTC hour, without reading bodies."""
    attempts = responses.select(
        *pages.REQUEST_KEY, "attempt", "received_at", "http_status", "elapsed_ms"
    ).distinct()
    is_retryable = pages.is_retryable(retry_policy)
    count_exprs = {
        "attempt_count": F.count("*"),
        "retry_count": F.count_if(F.col("attempt") > 1),
        "retryable_count": F.count_if(is_retryable),
        "refused_count": F.count_if(~is_retryable & (F.col("http_status") >= 400)),
    }
    # Pre-aggregate so the windows process one row per latency value in each hour, regardless of request volume.
    histogram = attempts.groupBy(
        utc_hour(F.col("received_at")).alias("hour_start"), "elapsed_ms"
    ).agg(
        F.count("elapsed_ms").alias("timed"),
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    hour_window = Window.partitionBy("hour_start")
    histogram = histogram.withColumns(
        {
            "at_most": F.sum("timed").over(hour_window.orderBy("elapsed_ms")),
            "all_timed": F.sum("timed").over(hour_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("at_most") * 100 >= F.col("all_timed") * percent,
                F.col("elapsed_ms"),
            )
        )

    return histogram.groupBy("hour_start").agg(
        *(total(name).alias(name) for name in count_exprs),
        percentile(50).alias("median_ms"),
        percentile(95).alias("p95_ms")
    )


def reconcile_runs(
    runs: DataFrame, responses: DataFrame, retry_policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Count each run's planned and lost pages, its delivered, usable and unique records, and its `shortfall`."""
    planned_responses = pages.filter_planned_attempts(
        pages.get_final_responses(responses, retry_policy), runs
    )
    delivered_pages = planned_responses.withColumn(
        "elements", evaluate_once(pages.delivered_elements())
    ).filter(F.col("elements").isNotNull())
    # The outer explode keeps one row with a null position for an empty page, so it still counts as delivered.
    elements = delivered_pages.select(
        "run_id", F.posexplode_outer("elements").alias("position", "element")
    )
    records = standardize(validate_for_load(decode_elements(elements)))

    identity_counts = records.groupBy(
        "run_id", F.when(is_valid(), record_fingerprint()).alias("identity")
    ).agg(
        F.count("position").alias("records"),
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("pages"),
    )
    planned_counts = runs.select(
        "run_id", "total_quantity", pages.planned_pages().alias("planned_pages")
    )
    return (
        identity_counts.unionByName(planned_counts, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            F.max("total_quantity").alias("total_quantity"),
            total("planned_pages").alias("planned_pages"),
            (total("planned_pages") - total("pages")).alias("lost_pages"),
            total("records").alias("delivered_records"),
            total("records", F.col("identity").isNotNull()).alias("usable_records"),
            F.count("identity").alias("unique_records"),
        )
        .withColumn(
            "shortfall",
            F.greatest("total_quantity", "delivered_records")
            - F.col("delivered_records"),
        )
    )
