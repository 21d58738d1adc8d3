"""Schemas of the tables that the jobs read and write."""

MASK = "****"

# The string columns of the persons table, in schema order. "county_code" matches the source's spelling.
PERSON_COLUMNS = (
    "firstname",
    "lastname",
    "email",
    "phone",
    "birthday",
    "gender",
    "street",
    "streetname",
    "buildingnumber",
    "city",
    "zipcode",
    "country",
    "county_code",
    "latitude",
    "longitude",
    "website",
    "image",
    "age_group",
    "email_provider",
)

# The quasi-identifiers: the only personal attributes that remain after masking.
ATTRIBUTES = ("city", "country", "age_group", "email_provider")

SUPPRESSED_COLUMNS = tuple(
    name for name in PERSON_COLUMNS if name not in (*ATTRIBUTES, "email")
)

PERSONS_SCHEMA = "id bigint, " + ", ".join(f"{name} string" for name in PERSON_COLUMNS)

FETCH_RUNS_SCHEMA = (
    "run_id bigint, started_at timestamp, total_quantity bigint, chunk_size int"
)

API_RESPONSES_SCHEMA = """
    run_id bigint, page_no int, attempt int, received_at timestamp,
    http_status int, error_text string, elapsed_ms int, body string
"""

RAW_RECORDS_SCHEMA = "seq bigint, fetched_at timestamp, record string"

TYPED_RECORDS_SCHEMA = """
    seq bigint, fetched_at timestamp, id bigint,
    firstname string, lastname string, email string, phone string, birthday string, gender string,
    address struct<
        id: bigint, street: string, streetname: string, buildingnumber: string, city: string,
        zipcode: string, country: string, county_code: string, latitude: double, longitude: double
    >,
    website string, image string
"""

PAIR_REVIEWS_SCHEMA = "review_id bigint, seq_a bigint, seq_b bigint, reviewed_at timestamp, same_person boolean"

TABLE_SCHEMAS = {
    "fetch_runs": FETCH_RUNS_SCHEMA,
    "api_responses": API_RESPONSES_SCHEMA,
    "raw_records": RAW_RECORDS_SCHEMA,
    "typed_records": TYPED_RECORDS_SCHEMA,
    "persons": PERSONS_SCHEMA,
    "pair_reviews": PAIR_REVIEWS_SCHEMA,
}
