"""DuckDB reference SQL for the final results of the queries in `streams`."""

from maskline.queries.shared_sql import (
    RESPONSE_CTES,
    ATTRIBUTES,
    OUTCOME_CTES,
    PERSON_ROW,
    RAW_CTES,
    lower,
    utc_hour,
)

MASKED_UNIQUE_PERSONS = f"WITH {RAW_CTES} SELECT {PERSON_ROW} FROM firsts"

HOURLY_VERDICTS = f"""
WITH {RAW_CTES} SELECT {utc_hour("fetched_at")} AS hour_start, verdict, count(*) AS record_count FROM judged GROUP BY ALL
"""

ROWS_IN_LARGE_GROUPS = f"SELECT id, {ATTRIBUTES} FROM persons QUALIFY count(*) OVER (PARTITION BY {ATTRIBUTES}) >= 5"

RUN_PROGRESS = f"""
WITH {RESPONSE_CTES}, {OUTCOME_CTES}
SELECT run_id, count(page_no) AS planned_pages, count(settled_at) AS settled_pages,
    count(*) FILTER (outcome = 'delivered') AS delivered_pages, coalesce(sum(record_count), 0)::BIGINT AS record_count,
    CASE WHEN settled_pages = planned_pages THEN max(settled_at) END AS completed_at
FROM fetch_runs LEFT JOIN outcomes USING (run_id) GROUP BY run_id
"""

FAILING_HOURS = """
SELECT window_start, count(*) AS attempt_count,
    count(*) FILTER (http_status IS NULL OR http_status >= 400) AS failed_count
FROM (
    SELECT http_status, to_timestamp((floor(epoch(received_at) / 900) - unnest(range(4))) * 900) AS window_start
    FROM (SELECT DISTINCT * FROM api_responses)
)
GROUP BY window_start HAVING attempt_count >= 5 AND 2 * failed_count >= attempt_count
"""

RESEND_BURSTS = f"""
WITH sightings AS (SELECT {lower("email")} AS email, fetched_at FROM typed_records WHERE email IS NOT NULL),
gaps AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY email ORDER BY fetched_at) AS gap
    FROM sightings
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY email ORDER BY fetched_at) AS burst FROM gaps
)
SELECT email, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS record_count
FROM numbered GROUP BY email, burst HAVING count(*) >= 3
"""
