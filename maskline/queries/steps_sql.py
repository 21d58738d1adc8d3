"""DuckDB reference SQL for the queries in `steps`."""

from maskline.queries.shared_sql import (
    RESPONSE_CTES,
    ELEMENT_CTES,
    OUTCOME_CTES,
    RAW_CTES,
    REQUEST_CTES,
    TYPED_DEDUP_CTES,
    age_group,
    capitalize,
    extract_digits,
    lower,
)
from maskline.schemas import SUPPRESSED_COLUMNS

_PROVIDER = "string_split(email, '@')[2]"
_MASKS = ", ".join(f"'****' AS {name}" for name in SUPPRESSED_COLUMNS)

PLANNED_REQUESTS = f"WITH {REQUEST_CTES} SELECT * FROM requests"

FAILED_REQUESTS = f"""
WITH {RESPONSE_CTES}, {OUTCOME_CTES} SELECT run_id, page_no, outcome, attempts FROM outcomes WHERE outcome <> 'delivered'
"""

RECORDS_PER_PAGE = f"""
WITH {ELEMENT_CTES} SELECT run_id, page_no, json_type, count(*) AS record_count FROM elements GROUP BY ALL
"""

CONSECUTIVE_IDS = (
    "SELECT seq, row_number() OVER (ORDER BY seq) AS id FROM typed_records"
)

RECORDS_WITH_REQUIRED_KEYS = (
    f"WITH {RAW_CTES} SELECT seq FROM flagged WHERE NOT missing_field"
)

RECORDS_WITH_VALID_EMAIL = (
    f"WITH {RAW_CTES} SELECT seq, email FROM flagged WHERE NOT bad_email"
)

RECORDS_WITH_VALID_BIRTHDAY = (
    f"WITH {RAW_CTES} SELECT seq, birthday FROM flagged WHERE NOT bad_birthday"
)

RECORDS_WITH_VALID_ADDRESS = (
    f"WITH {RAW_CTES} SELECT seq, city, country FROM flagged WHERE NOT bad_address"
)

CLEANABLE_RECORDS = f"WITH {RAW_CTES} SELECT seq, firstname, lastname, phone FROM flagged WHERE NOT (bad_name OR bad_phone)"

FLAT_ADDRESSES = (
    "SELECT seq, address.city AS city, address.country AS country FROM typed_records"
)

NORMALIZED_EMAILS = f"SELECT seq, {lower('email')} AS email FROM typed_records"

NORMALIZED_NAMES = f"""
SELECT seq, {capitalize("firstname")} AS firstname, {capitalize("lastname")} AS lastname FROM typed_records
"""

NORMALIZED_PHONES = f"SELECT seq, {extract_digits('phone')} AS phone FROM typed_records"

SUPPRESSED_FIELDS = f"SELECT seq, {_MASKS} FROM typed_records"

MASKED_EMAILS = f"SELECT seq, '****@' || {_PROVIDER} AS email FROM typed_records"

EMAIL_PROVIDERS = f"SELECT seq, {_PROVIDER} AS email_provider FROM typed_records"

AGE_GROUPS = f"SELECT seq, {age_group('birthday')} AS age_group FROM typed_records"

DUPLICATE_GROUP_SIZES = f"""
WITH {RAW_CTES}
SELECT copies, count(*) AS identity_count
FROM (SELECT count(*) AS copies FROM cleaned GROUP BY identity) GROUP BY copies
"""

TYPED_STAGE_COUNTS = f"""
WITH {TYPED_DEDUP_CTES}
SELECT fetched, usable AS valid, usable AS cleaned, usable - kept AS duplicate, kept AS "unique", kept AS anonymized
FROM (
    SELECT (SELECT count(*) FROM typed_records) AS fetched, (SELECT count(*) FROM typed_usable) AS usable,
        (SELECT count(*) FROM typed_firsts) AS kept
)
"""
