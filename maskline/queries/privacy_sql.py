"""DuckDB SQL equivalents of the queries in `privacy`."""

from maskline.queries.shared_sql import (
    ATTRIBUTES,
    BAND_START,
    IS_USER,
    TYPED_ATTRIBUTE_CTES,
    age_group,
    extract_digits,
    build_unpivot_sql,
)
from maskline.schemas import PERSON_COLUMNS

MASKING_VIOLATIONS = rf"""
SELECT id, field, CASE
    WHEN field IN ('city', 'country') THEN CASE WHEN regexp_matches(value, '[@0-9]') THEN 'free_text' END
    WHEN field = 'email_provider' THEN CASE WHEN regexp_matches(value, '[ ,\t\r\n]') THEN 'free_text' END
    WHEN field = 'email' THEN CASE WHEN (value = '****@' || email_provider) IS NOT TRUE THEN 'not_masked' END
    WHEN field = 'age_group' THEN CASE
        WHEN ({BAND_START} % 10 = 0 AND value = '[' || {BAND_START} || '-' || ({BAND_START} + 9) || ']') IS NOT TRUE
        THEN 'bad_label' END
    WHEN value IS DISTINCT FROM '****' THEN 'not_masked' END AS problem
FROM {build_unpivot_sql("persons", {name: name for name in PERSON_COLUMNS}, "id, age_group, email_provider")}
WHERE problem IS NOT NULL
"""

GROUP_SIZE_DISTRIBUTION = f"""
SELECT group_size, count(*) AS group_count, group_size * count(*) AS row_count,
    sum(row_count) OVER (ORDER BY group_size) / sum(row_count) OVER () AS cumulative_share
FROM (SELECT count(*) AS group_size FROM persons GROUP BY {ATTRIBUTES}) GROUP BY group_size
"""

PROVIDER_DIVERSITY = f"""
WITH cells AS (
    SELECT {ATTRIBUTES}, count(*) AS size, size / sum(size) OVER (PARTITION BY city, country, age_group) AS in_group,
        sum(size) OVER (PARTITION BY email_provider) / sum(size) OVER () AS in_table
    FROM persons WHERE email_provider IS NOT NULL GROUP BY {ATTRIBUTES}
)
SELECT city, country, age_group, sum(size)::BIGINT AS row_count, count(*) AS provider_count, max(in_group) AS top_share,
    (sum(abs(in_group - in_table)) + 1 - sum(in_table)) / 2 AS distance
FROM cells GROUP BY ALL
"""

REIDENTIFICATION_CANDIDATES = f"""
WITH {TYPED_ATTRIBUTE_CTES},
exact AS (SELECT [{ATTRIBUTES}] AS looks, count(*) AS size, min(id) AS least_id FROM persons GROUP BY ALL),
rough AS (SELECT [country, age_group, email_provider] AS looks, count(*) AS size FROM persons GROUP BY ALL)
SELECT seq, coalesce(exact.size, 0) AS candidates, coalesce(rough.size, 0) AS candidates_without_city,
    CASE WHEN exact.size = 1 THEN least_id END AS sole_id
FROM typed
LEFT JOIN exact ON exact.looks IS NOT DISTINCT FROM [{ATTRIBUTES}]
LEFT JOIN rough ON rough.looks IS NOT DISTINCT FROM [country, age_group, email_provider]
WHERE mailbox IS NOT NULL AND age_group IS NOT NULL
"""

RELEASED_ROWS = f"""
WITH level_0 AS (SELECT id, {ATTRIBUTES}, count(*) OVER (PARTITION BY {ATTRIBUTES}) >= 5 AS is_safe FROM persons),
level_1 AS (
    SELECT id, '****' AS city, country, age_group, email_provider,
        count(*) OVER (PARTITION BY country, age_group, email_provider) >= 5 AS is_safe
    FROM level_0 WHERE NOT level_0.is_safe
),
level_2 AS (
    SELECT * REPLACE ('****' AS email_provider, count(*) OVER (PARTITION BY country, age_group) >= 5 AS is_safe)
    FROM level_1 WHERE NOT level_1.is_safe
),
level_3 AS (
    SELECT * REPLACE ('****' AS age_group, count(*) OVER (PARTITION BY country) >= 5 AS is_safe)
    FROM level_2 WHERE NOT level_2.is_safe
),
level_4 AS (
    SELECT * REPLACE ('****' AS country, count(*) OVER () >= 5 AS is_safe)
    FROM level_3 WHERE NOT level_3.is_safe
)
{" UNION ALL ".join(f"SELECT id, {n} AS release_level, {ATTRIBUTES} FROM level_{n} WHERE is_safe" for n in range(5))}
"""

POLICY_COMPARISON = f"""
WITH policies AS (
    SELECT (n // 9)::INT AS place_level, (n // 3 % 3)::INT AS age_level, (n % 3)::INT AS provider_level, n
    FROM range(27) numbers(n)
),
groups AS (
    SELECT n, count(*) AS size FROM (SELECT *, unnest(range(27)) AS n FROM persons)
    GROUP BY n, [[city, country], [country], []][n // 9 + 1],
        [age_group, (({BAND_START} >= 60) IS TRUE)::VARCHAR, ''][n // 3 % 3 + 1],
        [email_provider, (({IS_USER}) IS TRUE)::VARCHAR, ''][n % 3 + 1]
),
scores AS (
    SELECT place_level, age_level, provider_level, count(*) FILTER (size >= 5) AS safe_groups,
        count(*) FILTER (size < 5) AS small_groups, coalesce(sum(size) FILTER (size < 5), 0)::BIGINT AS exposed_rows,
        exposed_rows * 20 <= coalesce(sum(size), 0) AS qualifies
    FROM policies LEFT JOIN groups USING (n) GROUP BY place_level, age_level, provider_level
)
SELECT * EXCLUDE (qualifies), qualifies AND row_number() OVER best_first = 1 AS chosen
FROM scores WINDOW best_first AS (ORDER BY qualifies DESC, safe_groups DESC, place_level, age_level, provider_level)
"""

TOKENIZED_RECORDS = f"""
WITH {TYPED_ATTRIBUTE_CTES}
SELECT seq, '****' AS firstname, '****' AS lastname, sha256('demo:' || mailbox) AS email_token,
    sha256('demo:' || nullif({extract_digits("phone")}, '')) AS phone_token, {age_group("birthday", 5)} AS age_group,
    address.zipcode[:2] || '***' AS zip_area, country
FROM typed
"""
