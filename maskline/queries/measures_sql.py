"""DuckDB SQL equivalents of the queries in `measures`."""

from maskline.queries.shared_sql import (
    AGE_START,
    BAND_START,
    IS_USER,
    build_unpivot_sql,
    percentage,
)

REPORT_INPUTS = "SELECT id, country, age_group, email_provider FROM persons"

PROVIDER_USERS = f"SELECT id, country, age_group FROM persons WHERE {IS_USER}"

PEOPLE_WITH_TOTAL = (
    "SELECT id, (SELECT count(*) FROM persons) AS total_users FROM persons"
)

BAND_STARTS = f"SELECT DISTINCT age_group, {AGE_START} AS age_start, {BAND_START} AS band_start FROM persons"

TABLE_SIZE = "SELECT count(*) AS total_records FROM persons"

ATTRIBUTE_CARDINALITY = """
SELECT count(DISTINCT city) AS city, count(DISTINCT country) AS country, count(DISTINCT age_group) AS age_group,
    count(DISTINCT email_provider) AS email_provider
FROM persons
"""

PEOPLE_PER_BAND = "SELECT age_group AS item, count(*) AS item_count FROM persons WHERE item IS NOT NULL GROUP BY item"

MOST_FREQUENT_VALUES = f"""
SELECT field, value AS item, count(*) AS item_count,
    row_number() OVER (PARTITION BY field ORDER BY item_count DESC, item) AS list_position
FROM {build_unpivot_sql("persons", {"country": "country", "email_provider": "email_provider"})}
WHERE value IS NOT NULL GROUP BY field, value QUALIFY list_position <= 5
"""

LOCAL_USER_COUNT = f"SELECT count(*) AS germany_gmail_users FROM persons WHERE {IS_USER} AND country = 'Germany'"

LOCAL_USER_SHARE = f"""
SELECT {percentage("locals", "people")} AS percentage, round(100 - percentage, 2) AS remaining_percentage
FROM (SELECT ({LOCAL_USER_COUNT}) AS locals, ({TABLE_SIZE}) AS people)
"""

SENIOR_USER_COUNT = f"SELECT count(*) AS over_60_gmail_count FROM persons WHERE {IS_USER} AND {AGE_START} >= 60"

USERS_PER_COUNTRY = f"SELECT country, count(*) AS user_count FROM persons WHERE {IS_USER} GROUP BY country"

USERS_PER_BAND = f"SELECT age_group, count(*) AS user_count FROM persons WHERE {IS_USER} GROUP BY age_group"

RANKED_COUNTRIES = f"SELECT *, rank() OVER (ORDER BY user_count DESC) AS country_rank FROM ({USERS_PER_COUNTRY})"

TOP_COUNTRIES = f"SELECT * FROM ({RANKED_COUNTRIES}) WHERE country_rank <= 3"

NUMBERED_TOP_COUNTRIES = f"""
SELECT row_number() OVER (ORDER BY country_rank, country) AS list_position, country_rank, country, user_count
FROM ({TOP_COUNTRIES}) WHERE country IS NOT NULL
"""

PACKED_BANDS_PER_PROVIDER = """
SELECT email_provider, string_agg(age_group || ':' || users, '; ' ORDER BY age_group) AS packed
FROM (SELECT email_provider, age_group, count(*) AS users FROM persons WHERE age_group IS NOT NULL GROUP BY ALL)
GROUP BY email_provider
"""
