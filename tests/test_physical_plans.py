"""Test the physical plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from maskline.operators import pages
from maskline.operators.decoding import decode_json
from maskline.operators.screening import validate_and_mask, deduplicate_persons
from maskline.operators.validation import is_valid
from maskline.queries import measures, privacy, quality, reports
from maskline.session import session_settings
from maskline.sources.tables import read_table


def get_physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) \w*{node_name}", plan, re.MULTILINE))


def test_validate_and_mask_parses_record_and_address_once_without_python_udfs(
    spark, small_dir
):
    validated_df = validate_and_mask(
        decode_json(read_table(spark, small_dir, "raw_records")), 2025, ["seq"]
    )
    plan = get_physical_plan(validated_df.filter(is_valid()).filter("seq > 5"))
    assert plan.count("from_json(") == 2
    assert count_plan_nodes(plan, "Exchange") == count_plan_nodes(plan, "Python") == 0
    assert "GreaterThan(seq,5)" in plan


def test_deduplication_uses_partial_hash_aggregation_and_one_shuffle_without_raw_records(
    spark, small_dir
):
    validated_df = validate_and_mask(
        decode_json(read_table(spark, small_dir, "raw_records")), 2025, ["seq"]
    )
    plan = get_physical_plan(deduplicate_persons(validated_df, ["seq"]))
    (shuffle_input,) = re.findall(r"\) Exchange\nInput.*", plan)
    assert (
        "partial_min(seq" in plan
        and count_plan_nodes(plan, "Sort") == 0
        and "record" not in shuffle_input
    )


def test_request_attempts_are_deduplicated_before_shuffle(spark, small_dir):
    plan = get_physical_plan(
        pages.explode_pages(read_table(spark, small_dir, "api_responses"))
    )
    assert (
        count_plan_nodes(plan, "Exchange") == 1 and "row_number(), 1, Partial" in plan
    )


def test_report_scans_three_columns_once_and_ranks_before_shuffle(spark, small_dir):
    plan = get_physical_plan(measures.report_row(spark, small_dir))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<country:string,age_group:string,email_provider:string>"
    ]
    assert count_plan_nodes(plan, "Join") == 0 and ", 3, Partial" in plan


def test_profile_scans_table_once(spark, small_dir):
    assert (
        count_plan_nodes(
            get_physical_plan(measures.profile_rows(spark, small_dir)), "Scan parquet"
        )
        == 1
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    assert "EqualTo(email_provider,gmail.example)" in get_physical_plan(
        reports.senior_counts(spark, small_dir)
    )
    assert "body" not in get_physical_plan(quality.fetch_health(spark, small_dir))


def test_planned_requests_are_not_broadcast(spark, small_dir):
    assert (
        count_plan_nodes(
            get_physical_plan(quality.run_reconciliation(spark, small_dir)), "Broadcast"
        )
        == 0
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.report_base_rows,
        reports.segment_shares,
        reports.report_by_provider,
        privacy.noisy_segment_counts,
    ],
)
def test_totals_and_grids_avoid_cross_joins(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert (
        count_plan_nodes(plan, "CartesianProduct")
        == count_plan_nodes(plan, "NestedLoopJoin")
        == 0
    )


@pytest.mark.parametrize(
    "query", [privacy.mask_with_policy, privacy.noisy_segment_counts]
)
def test_query_plans_do_not_leak_secret(spark, small_dir, query):
    # The secret is a dummy test value.
    with session_settings(spark, {"spark.maskline.secret": "hush-hush"}):
        result_df = query(spark, small_dir)
    result_df.collect()
    assert (
        "hush-hush"
        not in result_df._jdf.queryExecution().toString() + get_physical_plan(result_df)
    )
