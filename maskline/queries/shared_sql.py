"""Shared DuckDB SQL fragments. Each input table must be registered as a view with the same name.

The queries in the `*_sql` modules favor readability over scalability and are independent of the Spark code.
"""

from maskline.schemas import PERSON_COLUMNS, SUPPRESSED_COLUMNS

IS_USER = "email_provider = 'gmail.example'"
ATTRIBUTES = "city, country, age_group, email_provider"
FETCH_DAY = "make_timestamp(epoch_us(fetched_at))::DATE"
IS_RETRYABLE = "(http_status IS NULL OR http_status IN (500, 502, 503, 504))"
AGE_START = """
    CASE WHEN age_group IS NOT NULL
    THEN coalesce(try_cast(regexp_extract(substr(age_group, 2, 2), '^-?[0-9]+') AS INT), 0) END"""
BAND_START = r"try_cast(regexp_extract(age_group, '^\[(-?[0-9]{1,9})-', 1) AS INT)"
PLANNED_PAGES = "if(least(total_quantity, chunk_size) >= 1, (total_quantity - 1) // chunk_size + 1, 0)"

_MASKED_VALUES = {
    "email": "'****@' || email_provider",
    **dict.fromkeys(SUPPRESSED_COLUMNS, "'****'"),
}
PERSON_ROW = ", ".join(
    f"{_MASKED_VALUES.get(name, name)} AS {name}" for name in PERSON_COLUMNS
)


def lower(expr: str) -> str:
    """Build SQL to lowercase `expr`. DuckDB maps case per character, so dotted I and final sigma are handled first."""
    return rf"lower(regexp_replace(replace({expr}, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def capitalize(expr: str) -> str:
    """Build SQL to capitalize `expr`.

    DuckDB has no title case, so Latin letters whose title case differs from their upper case are mapped explicitly.
    """
    initial = f"""
        CASE lower({expr}[:1]) WHEN 'ß' THEN 'Ss' WHEN 'ǆ' THEN 'ǅ' WHEN 'ǉ' THEN 'ǈ' WHEN 'ǌ' THEN 'ǋ'
        ELSE upper({expr}[:1]) END"""
    return f"({initial} || substr({lower(expr)}, length({lower(f'{expr}[:1]')}) + 1))"


def extract_digits(expr: str) -> str:
    return rf"regexp_replace({expr}, '\P{{Nd}}', '', 'g')"


def is_email(expr: str) -> str:
    return rf"coalesce(regexp_matches({expr}, '^[^@]+@[^@]+\.[^@]+'), false)"


def birth_date(expr: str) -> str:
    return f"""
        CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}}| [0-9])') AND {expr}[:4] <> '0000'
        THEN try_cast(replace({expr}, ' ', '') AS DATE) END"""


def age_group(expr: str, width: int = 10) -> str:
    lower_bound = f"(floor((2025 - year({birth_date(expr)})) / {width}) * {width})::INT"
    return f"'[' || {lower_bound} || '-' || ({lower_bound} + {width - 1}) || ']'"


def utc_hour(timestamp: str) -> str:
    return f"to_timestamp(floor(epoch({timestamp}) / 3600) * 3600)"


def percentage(numerator: str, denominator: str) -> str:
    return (
        f"((20000 * {numerator} + {denominator}) // nullif(2 * {denominator}, 0)) / 100"
    )


def members(source: str) -> str:
    """Build CTEs that parse the JSON in a relation with `seq` and `record` columns.

    `objects` holds the records that are JSON objects, and `members` holds the last value for each of their keys.
    """
    return f"""
    objects AS (
        SELECT seq, record FROM {source} WHERE CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' END
    ),
    top_members AS (
        SELECT seq, m.key, m.type, m.value FROM objects, json_each(record) m
        QUALIFY row_number() OVER (PARTITION BY seq, m.key ORDER BY m.id DESC) = 1
    ),
    address_members AS (
        SELECT seq, m.key, m.type, m.value
        FROM (SELECT seq, value AS address FROM top_members WHERE key = 'address' AND type = 'OBJECT'),
            json_each(address) m
        QUALIFY row_number() OVER (PARTITION BY seq, m.key ORDER BY m.id DESC) = 1
    ),
    members AS (
        SELECT *, value ->> '$' AS text
        FROM (SELECT 'record' AS parent, * FROM top_members UNION ALL SELECT 'address', * FROM address_members)
    )"""


def json_type(duckdb_type: str) -> str:
    return f"""
        CASE WHEN {duckdb_type} = 'VARCHAR' THEN 'string'
        WHEN {duckdb_type} IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower({duckdb_type}) ELSE 'number' END"""


def build_validation_ctes(source: str) -> str:
    """Build CTEs that validate, clean and deduplicate a relation with `seq` and `record` columns.

    `judged` holds every row's validation result, `cleaned` the normalized valid rows, and `firsts` the unique ones.
    """
    string_columns = ", ".join(
        f"max(text) FILTER (parent = 'record' AND key = '{name}' AND type = 'VARCHAR') AS {name}"
        for name in ("firstname", "lastname", "email", "phone", "birthday")
    )
    return f"""{members(source)},
    fields AS (
        SELECT seq, {string_columns},
            max(text) FILTER (parent = 'address' AND key = 'city') AS city,
            max(text) FILTER (parent = 'address' AND key = 'country') AS country,
            coalesce(list(key) FILTER (parent = 'record'), []) AS keys,
            coalesce(list(key) FILTER (parent = 'address'), []) AS address_keys,
            list([parent, key, text] ORDER BY parent, key)
                FILTER (parent = 'address' OR key NOT IN ('id', 'address', 'firstname', 'lastname', 'email', 'phone'))
                AS other_fields
        FROM objects LEFT JOIN members USING (seq) GROUP BY seq
    ),
    flagged AS (
        SELECT *,
            NOT list_has_all(keys, ['firstname', 'lastname', 'email', 'birthday', 'address']) AS missing_field,
            NOT {is_email("email")} AS bad_email,
            {birth_date("birthday")} IS NULL AS bad_birthday,
            NOT list_has_all(address_keys, ['street', 'city', 'country']) AS bad_address,
            firstname IS NULL OR lastname IS NULL AS bad_name,
            list_contains(keys, 'phone') AND phone IS NULL AS bad_phone
        FROM fields
    ),
    judged AS (
        SELECT *, CASE
            WHEN keys IS NULL THEN 'not_object' WHEN missing_field THEN 'missing_field' WHEN bad_email THEN 'bad_email'
            WHEN bad_birthday THEN 'bad_birthday' WHEN bad_address THEN 'bad_address'
            WHEN bad_name OR bad_phone THEN 'malformed' ELSE 'valid' END AS verdict
        FROM {source} LEFT JOIN flagged USING (seq)
    ),
    cleaned AS (
        SELECT *, to_json([[[firstname, lastname, email, phone]], other_fields])::VARCHAR AS identity,
            {age_group("birthday")} AS age_group, split_part(email, '@', 2) AS email_provider
        FROM (
            SELECT * REPLACE (
                {capitalize("firstname")} AS firstname, {capitalize("lastname")} AS lastname,
                {lower("email")} AS email, {extract_digits("phone")} AS phone
            )
            FROM judged WHERE verdict = 'valid'
        )
    ),
    firsts AS (SELECT * FROM cleaned QUALIFY row_number() OVER (PARTITION BY identity ORDER BY seq) = 1)"""


def reports(source: str) -> str:
    """Build CTEs that aggregate `source` into `reports`, with one row per `report_key`.

    `source` must have `report_key`, `is_user`, `country` and `age_group` columns.
    """
    return f"""
    country_lists AS (
        SELECT report_key, string_agg(country || ':' || users, '; ' ORDER BY place, country) AS top_three_countries
        FROM (
            SELECT report_key, country, count(*) AS users,
                rank() OVER (PARTITION BY report_key ORDER BY count(*) DESC) AS place
            FROM {source} WHERE is_user GROUP BY report_key, country
        )
        WHERE place <= 3 GROUP BY report_key
    ),
    band_lists AS (
        SELECT report_key, string_agg(age_group || ':' || users, '; ' ORDER BY age_group) AS age_distribution
        FROM (SELECT report_key, age_group, count(*) AS users FROM {source} WHERE is_user GROUP BY ALL)
        GROUP BY report_key
    ),
    reports AS (
        SELECT * FROM (
            SELECT report_key, count(*) AS people,
                count(*) FILTER (is_user AND country = 'Germany') AS locals,
                count(*) FILTER (is_user AND {AGE_START} >= 60) AS seniors
            FROM {source} GROUP BY report_key
        )
        LEFT JOIN country_lists USING (report_key) LEFT JOIN band_lists USING (report_key)
    )"""


REPORT_ROW = f"""
    coalesce(people, 0) AS total_users, {percentage("locals", "people")} AS germany_gmail_percentage,
    top_three_countries, coalesce(seniors, 0) AS over_60_gmail_count, age_distribution"""


def build_report_sql(source: str) -> str:
    """Build the final CTEs and SELECT that compute the single-row report from a relation of masked rows."""
    return f"""
    everyone AS (SELECT 1 AS report_key, {IS_USER} AS is_user, * FROM {source}), {reports("everyone")}
    SELECT {REPORT_ROW} FROM (SELECT 1 AS report_key) LEFT JOIN reports USING (report_key)"""


RAW_CTES = build_validation_ctes("raw_records")

RESPONSE_CTES = f"""
    attempts AS (SELECT DISTINCT * FROM api_responses WHERE attempt BETWEEN 1 AND 4),
    answers AS (
        SELECT *, CASE WHEN http_status < 400 AND json_valid(body) THEN
            CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data') END END AS data
        FROM attempts WHERE NOT {IS_RETRYABLE}
        QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY attempt) = 1
    )"""

ELEMENT_CTES = f"""{RESPONSE_CTES},
    elements AS (
        SELECT run_id, page_no, e.key::INT AS record_pos, received_at, {json_type("e.type")} AS json_type,
            coalesce(e.value::VARCHAR, 'null') AS record,
            row_number() OVER (ORDER BY received_at, run_id, page_no, e.key::INT) AS seq
        FROM answers, json_each(data) e
    )"""

FETCHED_CTES = f"{ELEMENT_CTES}, {build_validation_ctes('elements')}"

REQUEST_CTES = f"""
    requests AS (
        SELECT run_id, page_no::INT AS page_no,
            least(chunk_size, total_quantity - page_no * chunk_size)::INT AS quantity
        FROM (SELECT *, unnest(range({PLANNED_PAGES})) AS page_no FROM fetch_runs)
    )"""

# Must follow RESPONSE_CTES in the WITH clause.
OUTCOME_CTES = f"""{REQUEST_CTES},
    outcomes AS (
        SELECT run_id, page_no, quantity,
            CASE WHEN last_attempt IS NULL THEN 'unanswered' WHEN attempt IS NULL THEN 'exhausted'
                WHEN http_status >= 400 THEN 'refused' WHEN data IS NULL THEN 'bad_body'
                ELSE 'delivered' END AS outcome,
            coalesce(attempt, last_attempt, 0) AS attempts,
            coalesce(json_array_length(data), 0)::BIGINT AS record_count,
            coalesce(received_at, fourth_at) AS settled_at
        FROM requests
        LEFT JOIN answers USING (run_id, page_no)
        LEFT JOIN (
            SELECT run_id, page_no, max(attempt) AS last_attempt, max(received_at) FILTER (attempt = 4) AS fourth_at
            FROM attempts GROUP BY ALL
        ) USING (run_id, page_no)
    )"""

TYPED_ATTRIBUTE_CTES = f"""
    typed AS (
        SELECT *, address.city AS city, address.country AS country, {age_group("birthday")} AS age_group,
            CASE WHEN {is_email("email")} THEN {lower("email")} END AS mailbox,
            split_part(mailbox, '@', 2) AS email_provider
        FROM typed_records
    )"""

TYPED_DEDUP_CTES = f"""{TYPED_ATTRIBUTE_CTES},
    typed_usable AS (
        SELECT * FROM typed
        WHERE (firstname || lastname || address.street || city || country || mailbox || age_group) IS NOT NULL
    ),
    typed_firsts AS (
        SELECT * FROM typed_usable
        QUALIFY row_number() OVER (
            PARTITION BY {capitalize("firstname")}, {capitalize("lastname")}, mailbox, {extract_digits("phone")},
                birthday, gender, address, website, image
            ORDER BY seq
        ) = 1
    )"""


def build_unpivot_sql(source: str, fields: dict[str, str], id_columns: str = "") -> str:
    """Build a subquery that unpivots `fields` of `source` into (`field`, `value`) rows, including nulls."""
    id_prefix = f"{id_columns}, " if id_columns else ""
    selects = (
        f"SELECT {id_prefix}'{name}' AS field, {expr} AS value FROM {source}"
        for name, expr in fields.items()
    )
    return f"({' UNION ALL '.join(selects)})"
