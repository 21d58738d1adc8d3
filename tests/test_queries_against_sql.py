"""Compare every built-in query that has a SQL equivalent with DuckDB on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from maskline.queries import (
    linkage,
    linkage_sql,
    loads,
    loads_sql,
    measures,
    measures_sql,
    privacy,
    privacy_sql,
    quality,
    quality_sql,
    records,
    records_sql,
    reports,
    reports_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)
from tests.comparison import assert_matches_sql

REFERENCE_SQL = {
    loads.ingest_persons: loads_sql.PERSONS_FROM_RESPONSES,
    loads.ingest_then_report: loads_sql.REPORT_FROM_RESPONSES,
    loads.ingest_stage_counts: loads_sql.STAGE_COUNTS,
    loads.ingest_typed_records: loads_sql.PERSONS_FROM_TYPED_RECORDS,
    loads.fetch_pages: loads_sql.REQUEST_OUTCOMES,
    loads.refresh_persons_table: loads_sql.REFRESHED_PERSONS,
    loads.incremental_append: loads_sql.APPENDED_PERSONS,
    loads.upsert_latest_by_email: loads_sql.LATEST_PER_EMAIL,
    loads.refresh_by_merge: loads_sql.CHANGED_GROUPS,
    loads.export_by_country: loads_sql.COUNTRY_MANIFEST,
    loads.store_in_database: loads_sql.ALL_PERSONS,
    loads.report_from_database: reports_sql.USAGE_REPORT,
    loads.publish_catalog_table: loads_sql.COLUMN_STATS_PER_EDITION,
    loads.replay_quarantine: loads_sql.REPLAYED_REJECTS,
    loads.gated_refresh: loads_sql.DAILY_DECISIONS,
    records.decode_records: records_sql.FLAT_RECORDS,
    records.validate_records: records_sql.VERDICTS,
    records.clean_records: records_sql.CLEANED_RECORDS,
    records.dedup_unique: records_sql.DEDUPLICATED_RECORDS,
    records.dedup_duplicates: records_sql.DUPLICATE_RECORDS,
    records.anonymize_records: records_sql.MASKED_RECORDS,
    records.record_lineage: records_sql.RECORD_OUTCOMES,
    reports.usage_report: reports_sql.USAGE_REPORT,
    reports.report_by_provider: reports_sql.REPORT_PER_PROVIDER,
    reports.daily_report_backfill: reports_sql.REPORT_PER_DAY,
    reports.report_base_rows: reports_sql.BASE_ROWS,
    reports.provider_country_ranks: reports_sql.COUNTRY_RANKS,
    reports.country_leaderboard: reports_sql.TOP_COUNTRIES_PER_PROVIDER,
    reports.provider_age_distribution: reports_sql.AGE_DISTRIBUTION,
    reports.segment_shares: reports_sql.SEGMENT_SHARES,
    reports.senior_counts: reports_sql.SENIORS_PER_COUNTRY,
    reports.segment_cube: reports_sql.SEGMENT_CUBE,
    reports.profile_persons: reports_sql.PROFILE_ROWS,
    reports.profile_by_country: reports_sql.PROFILE_PER_COUNTRY,
    reports.refresh_drift: reports_sql.DRIFT,
    quality.run_reconciliation: quality_sql.RUN_RECONCILIATION,
    quality.fetch_health: quality_sql.HOURLY_HEALTH,
    quality.rule_failure_combinations: quality_sql.FAILURE_COMBINATIONS,
    quality.schema_census: quality_sql.JSON_SCHEMA_PROFILE,
    quality.value_shape_profile: quality_sql.VALUE_FORMATS,
    quality.cleaning_impact: quality_sql.CLEANING_IMPACT,
    quality.repeat_cohorts: quality_sql.DUPLICATE_COHORTS,
    quality.reject_review_sample: quality_sql.REJECT_SAMPLE,
    linkage.residence_history: linkage_sql.RESIDENCE_PERIODS,
    linkage.email_conflicts: linkage_sql.EMAIL_CONFLICTS,
    linkage.near_duplicate_pairs: linkage_sql.NEAR_DUPLICATE_PAIRS,
    linkage.identity_clusters: linkage_sql.CLUSTER_MEMBERS,
    linkage.golden_records: linkage_sql.GOLDEN_RECORDS,
    privacy.mask_leak_audit: privacy_sql.MASKING_VIOLATIONS,
    privacy.group_size_audit: privacy_sql.GROUP_SIZE_DISTRIBUTION,
    privacy.provider_diversity_audit: privacy_sql.PROVIDER_DIVERSITY,
    privacy.relink_risk: privacy_sql.REIDENTIFICATION_CANDIDATES,
    privacy.k_anonymous_release: privacy_sql.RELEASED_ROWS,
    privacy.generalization_search: privacy_sql.POLICY_COMPARISON,
    privacy.mask_with_policy: privacy_sql.TOKENIZED_RECORDS,
    streams.stream_ingest_persons: streams_sql.MASKED_UNIQUE_PERSONS,
    streams.stream_validation_counts: streams_sql.HOURLY_VERDICTS,
    streams.stream_usage_report: reports_sql.USAGE_REPORT,
    streams.stream_run_progress: streams_sql.RUN_PROGRESS,
    streams.stream_error_alerts: streams_sql.FAILING_HOURS,
    streams.stream_resend_bursts: streams_sql.RESEND_BURSTS,
    streams.stream_release_gate: streams_sql.ROWS_IN_LARGE_GROUPS,
    steps.planned_requests: steps_sql.PLANNED_REQUESTS,
    steps.lost_requests: steps_sql.FAILED_REQUESTS,
    steps.records_per_page: steps_sql.RECORDS_PER_PAGE,
    steps.replaced_table: loads_sql.ALL_PERSONS,
    steps.table_written_in_batches: loads_sql.ALL_PERSONS,
    steps.consecutive_ids: steps_sql.CONSECUTIVE_IDS,
    steps.saved_top_countries: measures_sql.NUMBERED_TOP_COUNTRIES,
    steps.records_with_required_keys: steps_sql.RECORDS_WITH_REQUIRED_KEYS,
    steps.records_with_valid_email: steps_sql.RECORDS_WITH_VALID_EMAIL,
    steps.records_with_valid_birthday: steps_sql.RECORDS_WITH_VALID_BIRTHDAY,
    steps.records_with_valid_address: steps_sql.RECORDS_WITH_VALID_ADDRESS,
    steps.cleanable_records: steps_sql.CLEANABLE_RECORDS,
    steps.flat_places: steps_sql.FLAT_ADDRESSES,
    steps.standard_emails: steps_sql.NORMALIZED_EMAILS,
    steps.standard_names: steps_sql.NORMALIZED_NAMES,
    steps.standard_phones: steps_sql.NORMALIZED_PHONES,
    steps.suppressed_fields: steps_sql.SUPPRESSED_FIELDS,
    steps.masked_emails: steps_sql.MASKED_EMAILS,
    steps.email_providers: steps_sql.EMAIL_PROVIDERS,
    steps.age_groups: steps_sql.AGE_GROUPS,
    steps.identity_sizes: steps_sql.DUPLICATE_GROUP_SIZES,
    steps.typed_stage_counts: steps_sql.TYPED_STAGE_COUNTS,
    measures.report_inputs: measures_sql.REPORT_INPUTS,
    measures.provider_users: measures_sql.PROVIDER_USERS,
    measures.people_with_total: measures_sql.PEOPLE_WITH_TOTAL,
    measures.band_starts: measures_sql.BAND_STARTS,
    measures.table_size: measures_sql.TABLE_SIZE,
    measures.attribute_variety: measures_sql.ATTRIBUTE_CARDINALITY,
    measures.people_per_band: measures_sql.PEOPLE_PER_BAND,
    measures.commonest_values: measures_sql.MOST_FREQUENT_VALUES,
    measures.profile_rows: reports_sql.PROFILE_ROWS,
    measures.local_user_count: measures_sql.LOCAL_USER_COUNT,
    measures.local_user_share: measures_sql.LOCAL_USER_SHARE,
    measures.senior_user_count: measures_sql.SENIOR_USER_COUNT,
    measures.users_per_country: measures_sql.USERS_PER_COUNTRY,
    measures.users_per_band: measures_sql.USERS_PER_BAND,
    measures.ranked_countries: measures_sql.RANKED_COUNTRIES,
    measures.top_countries: measures_sql.TOP_COUNTRIES,
    measures.numbered_top_countries: measures_sql.NUMBERED_TOP_COUNTRIES,
    measures.packed_bands_per_provider: measures_sql.PACKED_BANDS_PER_PROVIDER,
    measures.report_row: reports_sql.USAGE_REPORT,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, medium_dir, awkward_dir, empty_dir):
    """Yield comparison futures for each selected query. They run concurrently because each leaves most cores idle."""

    def compare(query, data_dir: str) -> None:
        assert_matches_sql(
            query(spark.newSession(), data_dir), REFERENCE_SQL[query], data_dir
        )

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    data_dirs = (medium_dir, awkward_dir, empty_dir)
    pool = ThreadPoolExecutor(8)
    yield {
        query: [pool.submit(compare, query, data_dir) for data_dir in data_dirs]
        for query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    for future in comparisons[query]:
        future.result()


def test_unwrap_pages_matches_reference_sql(spark, any_data_dir):
    elements_df = records.unwrap_pages(spark, any_data_dir).drop("record")
    assert_matches_sql(elements_df, records_sql.PAGE_ELEMENTS, any_data_dir)
