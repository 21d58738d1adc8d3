"""DuckDB SQL equivalents of the queries in `quality`."""

from maskline.queries.shared_sql import (
    FETCH_DAY,
    FETCHED_CTES,
    IS_RETRYABLE,
    OUTCOME_CTES,
    RAW_CTES,
    build_unpivot_sql,
    json_type,
    members,
    utc_hour,
)

_CLEANED_FIELDS = {name: name for name in ("firstname", "lastname", "email", "phone")}
_FORMAT_FIELDS = {
    "birthday": "birthday",
    "phone": "phone",
    "zipcode": "address.zipcode",
}

RUN_RECONCILIATION = f"""
WITH {FETCHED_CTES}, {OUTCOME_CTES},
page_sums AS (
    SELECT run_id, total_quantity, count(page_no) AS planned_pages,
        count(*) FILTER (outcome <> 'delivered') AS lost_pages,
        coalesce(sum(record_count), 0)::BIGINT AS delivered_records
    FROM fetch_runs LEFT JOIN outcomes USING (run_id) GROUP BY ALL
),
record_sums AS (
    SELECT run_id, count(*) AS usable, count(DISTINCT identity) AS identities
    FROM cleaned JOIN requests USING (run_id, page_no) GROUP BY run_id
)
SELECT page_sums.*, coalesce(usable, 0) AS usable_records, coalesce(identities, 0) AS unique_records,
    greatest(total_quantity - delivered_records, 0) AS shortfall
FROM page_sums LEFT JOIN record_sums USING (run_id)
"""

HOURLY_HEALTH = f"""
SELECT * EXCLUDE (times), times[(len(times) + 1) // 2] AS median_ms, times[(len(times) * 95 + 99) // 100] AS p95_ms
FROM (
    SELECT {utc_hour("received_at")} AS hour_start, count(*) AS attempt_count,
        count(*) FILTER (attempt > 1) AS retry_count, count(*) FILTER ({IS_RETRYABLE}) AS retryable_count,
        count(*) FILTER (http_status >= 400 AND NOT {IS_RETRYABLE}) AS refused_count,
        list(elapsed_ms ORDER BY elapsed_ms) FILTER (elapsed_ms IS NOT NULL) AS times
    FROM (SELECT DISTINCT * FROM api_responses) GROUP BY hour_start
)
"""

FAILURE_COMBINATIONS = f"""
WITH {RAW_CTES}
SELECT missing_field, bad_email, bad_birthday, bad_address, bad_name, bad_phone, count(*) AS record_count
FROM flagged GROUP BY ALL
"""

JSON_SCHEMA_PROFILE = f"""
WITH {members("raw_records")}
SELECT parent, key AS key_name, {json_type("type")} AS json_type, count(*) AS record_count,
    count(*) / (SELECT count(*) FROM objects) AS record_share,
    min({FETCH_DAY}) AS first_day, max({FETCH_DAY}) AS last_day
FROM members JOIN raw_records USING (seq) GROUP BY 1, 2, 3
"""

VALUE_FORMATS = f"""
SELECT field, regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS shape,
    count(*) AS row_count, count(DISTINCT value) AS distinct_values,
    count(*) / sum(count(*)) OVER (PARTITION BY field) AS field_share
FROM {build_unpivot_sql("typed_records", _FORMAT_FIELDS)} WHERE value IS NOT NULL GROUP BY field, shape
"""

CLEANING_IMPACT = f"""
WITH {RAW_CTES},
changes AS (
    SELECT field, sent.value AS sent, kept.value AS kept
    FROM {build_unpivot_sql("judged", _CLEANED_FIELDS, "seq")} sent
    JOIN {build_unpivot_sql("cleaned", _CLEANED_FIELDS, "seq")} kept USING (seq, field)
)
SELECT field, count(sent) AS value_count, count(*) FILTER (sent <> kept) AS changed_count,
    count(*) FILTER (sent <> '' AND kept = '') AS emptied_count,
    count(DISTINCT sent) AS distinct_before, count(DISTINCT kept) AS distinct_after
FROM (SELECT unnest({list(_CLEANED_FIELDS)}) AS field) LEFT JOIN changes USING (field) GROUP BY field
"""

DUPLICATE_COHORTS = f"""
WITH {RAW_CTES},
dated AS (SELECT identity, {FETCH_DAY} AS day, min({FETCH_DAY}) OVER (PARTITION BY identity) AS first_day FROM cleaned),
sizes AS (SELECT first_day, count(DISTINCT identity) AS size FROM dated GROUP BY first_day)
SELECT first_day, (day - first_day)::INT AS days_later, count(*) AS record_count,
    count(DISTINCT identity) AS identity_count, count(DISTINCT identity) / size AS cohort_share
FROM dated JOIN sizes USING (first_day) GROUP BY first_day, days_later, size
"""

REJECT_SAMPLE = f"""
WITH {RAW_CTES}
SELECT *, count(*) OVER (PARTITION BY fetch_day, reason) AS stratum_rows,
    stratum_rows / least(stratum_rows, 5) AS weight
FROM (SELECT seq, {FETCH_DAY} AS fetch_day, verdict AS reason, record FROM judged WHERE verdict <> 'valid')
QUALIFY row_number() OVER (PARTITION BY fetch_day, reason ORDER BY sha256(seq::VARCHAR)) <= 5
"""
