"""DuckDB reference SQL for the queries in `linkage`."""

from maskline.queries.shared_sql import (
    TYPED_ATTRIBUTE_CTES,
    birth_date,
    capitalize,
    extract_digits,
    lower,
)

RESIDENCE_PERIODS = f"""
WITH {TYPED_ATTRIBUTE_CTES},
runs AS (
    SELECT *, row_number() OVER (PARTITION BY mailbox ORDER BY fetched_at, seq) AS place,
        place - row_number() OVER (PARTITION BY mailbox, city, country ORDER BY fetched_at, seq) AS run
    FROM typed WHERE (mailbox || city || country) IS NOT NULL
)
SELECT sha256(mailbox) AS email_key, row_number() OVER periods AS period_no, city, country,
    min(fetched_at) AS valid_from, lead(min(fetched_at)) OVER periods AS valid_to, count(*) AS record_count
FROM runs GROUP BY mailbox, city, country, run WINDOW periods AS (PARTITION BY mailbox ORDER BY min(place))
"""

EMAIL_CONFLICTS = f"""
WITH {TYPED_ATTRIBUTE_CTES}
SELECT mailbox AS email, count(*) AS record_count, count(DISTINCT {capitalize("firstname")}) AS firstnames,
    count(DISTINCT {capitalize("lastname")}) AS lastnames, count(DISTINCT {extract_digits("phone")}) AS phones,
    count(DISTINCT birthday) AS birthdays, count(DISTINCT country) AS countries
FROM typed WHERE mailbox IS NOT NULL
GROUP BY mailbox HAVING greatest(firstnames, lastnames, phones, birthdays, countries) > 1
"""

NEAR_DUPLICATE_PAIRS = f"""
WITH entries AS (
    SELECT {lower("firstname || ' ' || lastname")} AS name, {birth_date("birthday")} AS born,
        address.country AS country, min(seq) AS seq
    FROM typed_records GROUP BY ALL
),
pairs AS (
    SELECT a.seq AS seq_a, b.seq AS seq_b, a.name AS name_a, b.name AS name_b,
        list_distinct(string_split(a.name || b.name, '')) AS letters
    FROM entries a JOIN entries b USING (born, country)
    WHERE a.seq < b.seq AND abs(length(a.name) - length(b.name)) <= 2
),
-- DuckDB counts edits in bytes, so each pair's letters are first replaced by one byte each.
recoded AS (
    SELECT *, array_to_string(letters, '') AS used, array_to_string([chr(i::INT + 1) FOR i IN range(127)], '') AS bytes
    FROM pairs
)
SELECT seq_a, seq_b, levenshtein(translate(name_a, used, bytes), translate(name_b, used, bytes))::INT AS distance
FROM recoded WHERE distance <= 2
"""

_CLUSTER_CTES = f"""{TYPED_ATTRIBUTE_CTES},
uses AS (
    SELECT seq, birthday, mailbox AS contact FROM typed WHERE mailbox IS NOT NULL
    UNION ALL SELECT seq, birthday, {extract_digits("phone")} AS contact FROM typed WHERE length(contact) >= 7
),
links AS (
    SELECT seq, min(seq) OVER (PARTITION BY contact) AS hub FROM uses
    QUALIFY count(DISTINCT birthday) OVER (PARTITION BY contact) <= 5
),
edges AS (SELECT seq AS here, hub AS there FROM links UNION SELECT hub, seq FROM links),
reached AS (
    SELECT seq AS origin, seq FROM typed
    UNION SELECT origin, there FROM reached JOIN edges ON seq = here WHERE there > origin
),
clusters AS (SELECT seq, min(origin) AS cluster_id FROM reached GROUP BY seq)"""

CLUSTER_MEMBERS = f"""
WITH RECURSIVE {_CLUSTER_CTES}
SELECT seq, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters
"""

GOLDEN_RECORDS = f"""
WITH RECURSIVE {_CLUSTER_CTES}
SELECT cluster_id, count(*) AS record_count,
    last(city ORDER BY fetched_at, seq) FILTER ((city || country) IS NOT NULL) AS city,
    last(country ORDER BY fetched_at, seq) FILTER ((city || country) IS NOT NULL) AS country,
    last(age_group ORDER BY fetched_at, seq) FILTER (age_group IS NOT NULL) AS age_group,
    last(email_provider ORDER BY fetched_at, seq) FILTER (mailbox IS NOT NULL) AS email_provider,
    max(fetched_at) AS last_fetched_at
FROM typed JOIN clusters USING (seq) GROUP BY cluster_id
"""
