"""DuckDB SQL equivalents of the queries in `reports`."""

from maskline.queries.shared_sql import (
    AGE_START,
    ATTRIBUTES,
    BAND_START,
    FETCH_DAY,
    IS_USER,
    RAW_CTES,
    REPORT_ROW,
    TYPED_DEDUP_CTES,
    build_unpivot_sql,
    build_report_sql,
    percentage,
    reports,
)

_ATTRIBUTE_FIELDS = {name: name for name in ATTRIBUTES.split(", ")}
_TABLE_SIZE = "(SELECT count(*) FROM persons)"

USAGE_REPORT = f"WITH {build_report_sql('persons')}"

REPORT_PER_PROVIDER = f"""
WITH users AS (SELECT email_provider AS report_key, true AS is_user, * FROM persons WHERE email_provider IS NOT NULL),
{reports("users")}
SELECT report_key AS email_provider, people AS user_count, {_TABLE_SIZE} AS total_users,
    {percentage("locals", _TABLE_SIZE)} AS germany_percentage, top_three_countries, seniors AS over_60_count,
    age_distribution
FROM reports
"""

REPORT_PER_DAY = f"""
WITH {RAW_CTES},
daily AS (SELECT DISTINCT {FETCH_DAY} AS report_key, identity, {IS_USER} AS is_user, country, age_group FROM cleaned),
{reports("daily")}
SELECT report_key AS fetch_day, {REPORT_ROW}
FROM (SELECT DISTINCT {FETCH_DAY} AS report_key FROM raw_records) LEFT JOIN reports USING (report_key)
"""

BASE_ROWS = f"""
SELECT id, {_TABLE_SIZE} AS total_users, {IS_USER} AS is_gmail, country, age_group, {AGE_START} AS age_start,
    {BAND_START} AS band_start
FROM persons
"""

COUNTRY_RANKS = f"""
SELECT country, count(*) FILTER ({IS_USER}) AS user_count, count(*) AS person_count,
    user_count / person_count AS provider_share, rank() OVER (ORDER BY user_count DESC) AS country_rank
FROM persons GROUP BY country HAVING user_count > 0
"""

TOP_COUNTRIES_PER_PROVIDER = """
SELECT *, row_number() OVER (PARTITION BY email_provider ORDER BY country_rank, country) AS list_position
FROM (
    SELECT email_provider, country, count(*) AS user_count,
        rank() OVER (PARTITION BY email_provider ORDER BY user_count DESC) AS country_rank
    FROM persons WHERE email_provider IS NOT NULL GROUP BY email_provider, country
)
WHERE country_rank <= 3 AND country IS NOT NULL
"""

AGE_DISTRIBUTION = f"""
SELECT age_group, count(*) FILTER ({IS_USER}) AS user_count, count(*) AS person_count,
    user_count / sum(user_count) OVER () AS user_share, row_number() OVER (ORDER BY age_group) AS list_position
FROM persons WHERE age_group IS NOT NULL GROUP BY age_group HAVING user_count > 0
"""

SEGMENT_SHARES = f"""
SELECT country, email_provider, user_count, {percentage("user_count", "people")} AS percentage,
    round(100 - percentage, 2) AS remaining_percentage
FROM (SELECT country, email_provider, count(*) AS user_count, {_TABLE_SIZE} AS people FROM persons GROUP BY 1, 2)
"""

SENIORS_PER_COUNTRY = f"""
SELECT country, count(*) AS user_count, count(*) FILTER ({AGE_START} >= 60) AS reported_seniors,
    count(*) FILTER ({BAND_START} >= 60) AS true_seniors,
    count(*) FILTER ({BAND_START} >= 60 AND {AGE_START} < 60) AS missed_seniors
FROM persons WHERE {IS_USER} GROUP BY country
"""

SEGMENT_CUBE = f"""
SELECT grouping(country, age_group, email_provider)::INT AS rolled_up, country, age_group, email_provider,
    count(*) AS person_count, count(*) FILTER (is_user) AS gmail_count
FROM (SELECT *, {IS_USER} AS is_user FROM persons)
GROUP BY CUBE (country, age_group, email_provider) HAVING count(*) > 0
"""

PROFILE_ROWS = f"""
WITH cells AS {build_unpivot_sql("persons", _ATTRIBUTE_FIELDS)},
lists AS (
    SELECT field, value, count(*) AS size, row_number() OVER (PARTITION BY field ORDER BY size DESC, value) AS place
    FROM cells WHERE value IS NOT NULL GROUP BY field, value
)
SELECT 'total_records' AS metric, 'all' AS item, count(*) AS item_count, NULL::BIGINT AS list_position FROM persons
UNION ALL SELECT 'unique_values', field, count(value), NULL
    FROM (SELECT unnest({list(_ATTRIBUTE_FIELDS)}) AS field) LEFT JOIN lists USING (field) GROUP BY field
UNION ALL SELECT 'most_common_countries', value, size, place FROM lists WHERE field = 'country' AND place <= 5
UNION ALL SELECT 'top_email_providers', value, size, place FROM lists WHERE field = 'email_provider' AND place <= 5
UNION ALL SELECT 'age_group_distribution', value, size, place FROM lists WHERE field = 'age_group'
"""

PROFILE_PER_COUNTRY = f"""
SELECT country, field,
    row_number() OVER (PARTITION BY country, field ORDER BY value IS NULL, count(*) DESC, value) AS list_position,
    value AS item, count(*) AS item_count, count(value) OVER (PARTITION BY country, field) AS distinct_values,
    sum(count(*)) OVER (PARTITION BY country, field)::BIGINT AS country_rows
FROM {build_unpivot_sql("persons", _ATTRIBUTE_FIELDS, "country")} WHERE field <> 'country'
GROUP BY country, field, value QUALIFY list_position <= 5 AND value IS NOT NULL
"""

DRIFT = f"""
WITH {TYPED_DEDUP_CTES},
sides AS (SELECT {ATTRIBUTES}, false AS is_new FROM persons UNION ALL SELECT {ATTRIBUTES}, true FROM typed_firsts),
counts AS (
    SELECT field, value, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows
    FROM {build_unpivot_sql("sides", _ATTRIBUTE_FIELDS, "is_new")} GROUP BY field, value
)
SELECT field, count(value) FILTER (old_rows > 0) AS old_distinct, count(value) FILTER (new_rows > 0) AS new_distinct,
    count(value) FILTER (old_rows = 0) AS added_values, count(value) FILTER (new_rows = 0) AS dropped_values,
    sum(abs(old_rows / nullif({_TABLE_SIZE}, 0) - new_rows / nullif((SELECT count(*) FROM typed_firsts), 0))) / 2
        AS distance
FROM (SELECT unnest({list(_ATTRIBUTE_FIELDS)}) AS field) LEFT JOIN counts USING (field) GROUP BY field
"""
