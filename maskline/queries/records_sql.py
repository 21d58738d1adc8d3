"""DuckDB SQL equivalents of the queries in `records`."""

from maskline.queries.shared_sql import FETCHED_CTES, PERSON_ROW, RAW_CTES, age_group

# `record` is excluded because the same JSON element can be serialized in different ways.
PAGE_ELEMENTS = f"""
WITH {FETCHED_CTES}
SELECT run_id, page_no, record_pos, received_at, seq AS arrival_no, json_type, email FROM judged
"""

FLAT_RECORDS = f"""
WITH {RAW_CTES},
details AS (
    SELECT seq,
        max(text) FILTER (parent = 'address' AND key = 'city' AND type = 'VARCHAR') AS city,
        max(text) FILTER (parent = 'address' AND key = 'country' AND type = 'VARCHAR') AS country,
        max(number) FILTER (parent = 'address' AND key = 'latitude') AS latitude,
        max(number) FILTER (parent = 'address' AND key = 'longitude') AS longitude,
        string_agg(key, ',' ORDER BY key) FILTER (parent = 'record' AND type = 'NULL') AS null_keys
    FROM (SELECT *, CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN text::DOUBLE END AS number FROM members)
    GROUP BY seq
)
SELECT seq, firstname, lastname, email, phone, birthday, details.city, details.country, latitude, longitude,
    coalesce(array_to_string(list_sort([k FOR k IN known IF k NOT IN keys]), ','), '') AS absent_keys,
    coalesce(null_keys, '') AS null_keys,
    coalesce(array_to_string(list_sort([k FOR k IN keys IF k NOT IN known]), ','), '') AS extra_keys
FROM (
    SELECT *,
        ['id', 'firstname', 'lastname', 'email', 'phone', 'birthday', 'gender', 'address', 'website', 'image'] AS known
    FROM fields
)
LEFT JOIN details USING (seq)
"""

VERDICTS = f"WITH {RAW_CTES} SELECT seq, replace(verdict, 'malformed', 'valid') AS verdict FROM judged"

CLEANED_RECORDS = f"WITH {RAW_CTES} SELECT seq, firstname, lastname, email, phone, birthday FROM cleaned"

DEDUPLICATED_RECORDS = f"WITH {RAW_CTES} SELECT min(seq) AS seq, email, count(*) AS copies FROM cleaned GROUP BY identity, email"

DUPLICATE_RECORDS = f"""
WITH {RAW_CTES}
SELECT seq, min(seq) OVER copies AS first_seq, row_number() OVER copies AS occurrence, email
FROM cleaned WINDOW copies AS (PARTITION BY identity ORDER BY seq) QUALIFY occurrence > 1
"""

MASKED_RECORDS = f"""
WITH {RAW_CTES}
SELECT seq, {PERSON_ROW}
FROM (
    SELECT seq, city, country, {age_group("birthday")} AS age_group, split_part(email, '@', 2) AS email_provider
    FROM flagged WHERE NOT bad_birthday AND contains(email, '@') AND list_has_all(address_keys, ['city', 'country'])
)
"""

RECORD_OUTCOMES = f"""
WITH {FETCHED_CTES},
ids AS (SELECT identity, seq AS first_seq, row_number() OVER (ORDER BY seq) AS stored_id FROM firsts)
SELECT run_id, page_no, record_pos,
    CASE WHEN verdict <> 'valid' THEN verdict WHEN seq = first_seq THEN 'stored' ELSE 'duplicate' END AS fate,
    stored_id
FROM judged LEFT JOIN (SELECT seq, first_seq, stored_id FROM cleaned JOIN ids USING (identity)) USING (seq)
"""
