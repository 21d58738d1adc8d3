"""DuckDB reference SQL for the queries in `loads`."""

from maskline.queries.shared_sql import (
    RESPONSE_CTES,
    ATTRIBUTES,
    FETCH_DAY,
    FETCHED_CTES,
    OUTCOME_CTES,
    PERSON_ROW,
    RAW_CTES,
    TYPED_ATTRIBUTE_CTES,
    TYPED_DEDUP_CTES,
    build_report_sql,
    build_validation_ctes,
)
from maskline.schemas import PERSON_COLUMNS

REQUEST_OUTCOMES = (
    f"WITH {RESPONSE_CTES}, {OUTCOME_CTES} SELECT * EXCLUDE (settled_at) FROM outcomes"
)

PERSONS_FROM_RESPONSES = f"WITH {FETCHED_CTES} SELECT row_number() OVER (ORDER BY seq) AS id, {PERSON_ROW} FROM firsts"

STAGE_COUNTS = f"""
WITH {FETCHED_CTES}
SELECT 'fetched' AS stage, count(*) AS record_count FROM judged
UNION ALL SELECT 'valid', count(*) FROM judged WHERE verdict IN ('valid', 'malformed')
UNION ALL SELECT 'cleaned', count(*) FROM cleaned
UNION ALL SELECT 'duplicate', count(*) - count(DISTINCT identity) FROM cleaned
UNION ALL SELECT unnest(['unique', 'anonymized', 'stored']), count(*) FROM firsts
"""

REPORT_FROM_RESPONSES = f"WITH {FETCHED_CTES}, {build_report_sql('firsts')}"

PERSONS_FROM_TYPED_RECORDS = f"""
WITH {TYPED_DEDUP_CTES} SELECT row_number() OVER (ORDER BY seq) AS id, {PERSON_ROW} FROM typed_firsts
"""

REFRESHED_PERSONS = f"""
WITH {RAW_CTES}
SELECT (SELECT greatest(max(id), 0) FROM persons) + row_number() OVER (ORDER BY seq) AS id, {PERSON_ROW} FROM firsts
"""

APPENDED_PERSONS = f"""
WITH {RAW_CTES},
loads AS (
    SELECT *, CASE WHEN fetched_at < TIMESTAMPTZ '2025-03-15 00:00:00+00' THEN 1
        WHEN fetched_at < TIMESTAMPTZ '2025-03-22 00:00:00+00' THEN 2 ELSE 3 END AS load_no
    FROM cleaned QUALIFY row_number() OVER (PARTITION BY identity ORDER BY load_no, seq) = 1
)
SELECT row_number() OVER (ORDER BY load_no, seq) AS id, load_no, seq, {ATTRIBUTES} FROM loads
"""

LATEST_PER_EMAIL = f"""
WITH {TYPED_ATTRIBUTE_CTES}
SELECT sha256(mailbox) AS email_key, seq, fetched_at, {ATTRIBUTES},
    min(fetched_at) OVER (PARTITION BY mailbox) AS first_fetched_at,
    count(*) OVER (PARTITION BY mailbox) AS record_count
FROM typed WHERE mailbox IS NOT NULL AND age_group IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY mailbox ORDER BY fetched_at DESC, seq DESC) = 1
"""

CHANGED_GROUPS = f"""
WITH {RAW_CTES},
groups AS (
    SELECT {ATTRIBUTES}, count(id) AS old_count, count(*) - count(id) AS new_count, list(id ORDER BY id) AS ids
    FROM (SELECT {ATTRIBUTES}, id FROM persons UNION ALL SELECT {ATTRIBUTES}, NULL FROM firsts) GROUP BY ALL
)
SELECT {ATTRIBUTES}, old_count, new_count, greatest(new_count - old_count, 0) AS inserted,
    greatest(old_count - new_count, 0) AS deleted, ids[least(old_count, new_count)] AS last_kept_id
FROM groups WHERE old_count <> new_count
"""

COUNTRY_MANIFEST = """
SELECT country, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id, count(DISTINCT city) AS distinct_cities
FROM persons GROUP BY country
"""

ALL_PERSONS = "SELECT * FROM persons"

DAILY_DECISIONS = f"""
WITH RECURSIVE {RAW_CTES},
days AS (
    SELECT {FETCH_DAY} AS fetch_day, count(*) AS fetched_count, count(*) - count(identity) AS dropped_count,
        count(DISTINCT identity) AS load_rows, row_number() OVER (ORDER BY {FETCH_DAY}) AS day_no
    FROM raw_records LEFT JOIN (SELECT seq, identity FROM cleaned) USING (seq) GROUP BY 1
),
states(day_no, decision, live_day, live_rows) AS (
    SELECT 0::BIGINT, '', NULL::DATE, 0::BIGINT
    UNION ALL
    SELECT day_no, verdict, if(verdict = 'published', fetch_day, live_day),
        if(verdict = 'published', load_rows, live_rows)
    FROM (
        SELECT days.*, live_day, live_rows, CASE WHEN 100 * dropped_count > 15 * fetched_count THEN 'too_dirty'
            WHEN 2 * load_rows < live_rows THEN 'too_small' ELSE 'published' END AS verdict
        FROM states JOIN days ON days.day_no = states.day_no + 1
    )
)
SELECT * EXCLUDE (day_no) FROM days JOIN states USING (day_no)
"""

REPLAYED_REJECTS = rf"""
WITH first_load AS (WITH {RAW_CTES} SELECT seq, record, birthday, verdict AS old_reason FROM judged),
repaired AS (
    SELECT seq, old_reason, CASE WHEN regexp_full_match(birthday, '[0-9]{{2}}\.[0-9]{{2}}\.[0-9]{{4}}')
        THEN regexp_replace(record, '\}}\s*$', '') || ',"birthday":"'
            || concat_ws('-', birthday[7:], birthday[4:5], birthday[:2]) || '"}}'
        ELSE record END AS record
    FROM first_load
),
{build_validation_ctes("repaired")},
stored AS (
    SELECT identity, seq AS stored_seq, age_group, row_number() OVER (ORDER BY old_reason <> 'valid', seq) AS stored_id
    FROM (FROM cleaned QUALIFY row_number() OVER (PARTITION BY identity ORDER BY old_reason <> 'valid', seq) = 1)
)
SELECT seq, old_reason,
    CASE WHEN verdict <> 'valid' THEN verdict WHEN seq = stored_seq THEN 'recovered' ELSE 'duplicate' END AS fate,
    stored_id, age_group
FROM judged LEFT JOIN (SELECT seq, identity FROM cleaned) USING (seq) LEFT JOIN stored USING (identity)
WHERE old_reason <> 'valid'
"""

_COLUMN_STATS = " UNION ALL ".join(
    f"""SELECT {version} AS edition, '{name}' AS column_name, {position} AS column_position,
        '{"bigint" if name == "id" else "string"}' AS data_type, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(*) FILTER ({name}::VARCHAR = '****') AS masked_count,
        count(DISTINCT {name}) AS distinct_count FROM {table}"""
    for version, table in enumerate(("persons", "refreshed"), 1)
    for position, name in enumerate(("id", *PERSON_COLUMNS), 1)
)
COLUMN_STATS_PER_EDITION = (
    f"WITH refreshed AS MATERIALIZED ({PERSONS_FROM_TYPED_RECORDS}) {_COLUMN_STATS}"
)
