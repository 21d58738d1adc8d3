"""Validation, cleaning, de-duplication and masking of records. All people here are made up for the tests."""

import hashlib
import json

import pytest

from maskline.operators.cleaning import clean
from maskline.operators.decoding import (
    SchemaError,
    decode_json,
    decode_typed,
    flatten_json,
)
from maskline.operators.duplicates import (
    deduplicate_records,
    find_duplicates,
    with_fingerprint,
    with_row_fingerprint,
)
from maskline.operators.masking import Policy, Rule, anonymize, apply_policy
from maskline.operators.validation import (
    has_keys,
    validate_for_load,
    validate,
    validation_failure_conditions,
)
from maskline.schemas import MASK, PERSON_COLUMNS, SUPPRESSED_COLUMNS
from tests.builders import (
    ABSENT,
    make_df,
    make_person,
    place,
    make_raw_df,
    make_typed_df,
)
from tests.comparison import collect_sorted_rows

VERDICT_CASES = [
    (make_person(), "valid"),
    (make_person(firstname="", address=place(city=None, country=None)), "valid"),
    (make_person(phone="", birthday="2999-1-1"), "valid"),
    (None, "not_object"),
    ([make_person()], "not_object"),
    (json.dumps(make_person())[:-1], "not_object"),
    (make_person(lastname=ABSENT, email="nobody"), "missing_field"),
    (make_person(email=ABSENT, Email="ada@mail.example"), "missing_field"),
    (make_person(email=None, birthday="soon"), "bad_email"),
    (make_person(email={"a@b": "c.d"}), "bad_email"),
    (make_person(birthday=19900101, address=None), "bad_birthday"),
    (make_person(address=place(city=ABSENT)), "bad_address"),
    (make_person(address=json.dumps(place())), "bad_address"),
    (make_person(address=["street", "city", "country"]), "bad_address"),
    (make_person(firstname=None), "malformed"),
    (make_person(lastname=7), "malformed"),
    (make_person(phone=None), "malformed"),
    (make_person(phone=4930123), "malformed"),
]


def test_first_failing_rule_determines_verdict(spark):
    decoded_df = decode_json(
        make_raw_df(spark, [record for record, _ in VERDICT_CASES])
    )
    expected = [verdict for _, verdict in VERDICT_CASES]
    assert collect_sorted_rows(validate_for_load(decoded_df), "seq", "verdict") == list(
        enumerate(expected)
    )
    expected_before_cleaning = [
        verdict.replace("malformed", "valid") for verdict in expected
    ]
    assert collect_sorted_rows(validate(decoded_df), "seq", "verdict") == list(
        enumerate(expected_before_cleaning)
    )


def test_supports_custom_validation_rules(spark):
    rules = {**validation_failure_conditions(), "no_phone": ~has_keys("has", ["phone"])}
    decoded_df = decode_json(
        make_raw_df(
            spark, [make_person(), make_person(phone="1"), make_person(email="nobody")]
        )
    )
    assert collect_sorted_rows(validate(decoded_df, rules), "seq", "verdict") == [
        (0, "no_phone"),
        (1, "valid"),
        (2, "bad_email"),
    ]


def test_typed_input_treats_null_as_missing(spark):
    records = [
        make_person(phone=None),
        make_person(firstname=None),
        make_person(address=None),
        make_person(address=place(city=None)),
    ]
    verdicts = collect_sorted_rows(
        validate_for_load(decode_typed(make_typed_df(spark, records))), "seq", "verdict"
    )
    assert verdicts == list(
        enumerate(["valid", "missing_field", "missing_field", "bad_address"])
    )


def test_schema_error_lists_missing_and_mistyped_columns(spark):
    typed_df = make_df(
        spark,
        [],
        "seq bigint, firstname string, email int, birthday string, address struct<city: string>",
    )
    with pytest.raises(
        SchemaError,
        match="lastname is missing; address.street is missing.*email is int",
    ):
        decode_typed(typed_df)


def test_typed_input_allows_missing_optional_columns(spark):
    typed_df = make_typed_df(spark, [make_person()]).drop(
        "phone", "gender", "website", "image", "id"
    )
    assert collect_sorted_rows(clean(decode_typed(typed_df)), "firstname", "phone") == [
        ("Ada", None)
    ]


def test_cleaning_normalizes_four_fields_without_trimming(spark):
    dirty_record = make_person(
        firstname="mary ANN ",
        lastname=" QUILL",
        email="Ada@Mail.Example ",
        phone="+49 (30) 1",
        gender="F",
    )
    expected = ("Mary ann ", " quill", "ada@mail.example ", "49301", "1990-01-01")
    for decoded_df in (
        decode_json(make_raw_df(spark, [dirty_record])),
        decode_typed(make_typed_df(spark, [dirty_record])),
    ):
        cleaned_columns = ("firstname", "lastname", "email", "phone")
        assert collect_sorted_rows(clean(decoded_df), *cleaned_columns, "birthday") == [
            expected
        ]
        assert (
            clean(decoded_df).drop(*cleaned_columns).collect()
            == decoded_df.drop(*cleaned_columns).collect()
        )


def test_flatten_json_distinguishes_missing_null_and_extra_keys(spark):
    record = make_person(
        phone=5,
        gender=None,
        zeta=None,
        Alpha=1,
        address=place(city=7, latitude=1, longitude="2"),
    )
    flattened_df = flatten_json(make_raw_df(spark, [record, "[]"]), ["seq"])
    columns = (
        "phone",
        "city",
        "latitude",
        "longitude",
        "absent_keys",
        "null_keys",
        "extra_keys",
    )
    assert collect_sorted_rows(flattened_df, *columns) == [
        (None, None, 1.0, None, "image,website", "gender,zeta", "Alpha,zeta")
    ]


def test_fingerprint_ignores_only_source_id_and_differences_removed_by_cleaning(spark):
    original = make_person(phone="+49 30", address=place(id=7))
    equivalent_records = [
        original,
        original
        | {"id": 2, "email": "ADA@mail.example", "firstname": "ADA", "phone": "49-30"},
        dict(reversed(original.items())),
        original | {"address": place(id="7")},
    ]
    distinct_records = [
        original | overrides
        for overrides in (
            {"address": place(id=8)},
            {"address": place(id=7.0)},
            {"birthday": "1990-1-1"},
            {"title": None},
            {"title": ""},
            {"phone": ""},
            {"address": place(id=7, title="")},
        )
    ]
    records = [*equivalent_records, *distinct_records, make_person(address=place(id=7))]
    fingerprinted_df = with_fingerprint(
        clean(decode_json(make_raw_df(spark, records)))
    ).select("identity", "seq")
    assert collect_sorted_rows(
        deduplicate_records(fingerprinted_df, ["seq"]), "seq", "copies"
    ) == [(0, 4), *((seq, 1) for seq in range(4, 12))]
    duplicates = collect_sorted_rows(
        find_duplicates(fingerprinted_df, ["seq"]), "seq", "first.seq", "occurrence"
    )
    assert duplicates == [(1, 0, 2), (2, 0, 3), (3, 0, 4)]


def test_deduplicates_rows_with_arbitrary_schema(spark):
    rows = [
        (1, "test@example.com", {"city": "Lowford", "height": 0.0}),
        (2, "test@example.com", {"city": "Lowford", "height": -0.0}),
        (3, "other@example.com", {"city": None, "height": None}),
        (4, "other@example.com", None),
    ]
    schema = "id int, email string, address struct<city: string, height: double>"
    fingerprinted_df = with_row_fingerprint(make_df(spark, rows, schema))
    assert collect_sorted_rows(
        deduplicate_records(fingerprinted_df, ["id"]), "id", "address.city"
    ) == [(1, "Lowford"), (3, None), (4, None)]
    assert collect_sorted_rows(find_duplicates(fingerprinted_df, ["id"]), "id") == [
        (2,)
    ]


def test_masking_exposes_only_four_attributes(spark):
    masked_df = anonymize(
        decode_json(
            make_raw_df(
                spark, [make_person(email="Ada@Mail.example@x", note="private")]
            )
        ),
        2025,
    )
    assert masked_df.columns == list(PERSON_COLUMNS)
    assert masked_df.first().asDict() == {
        **dict.fromkeys(SUPPRESSED_COLUMNS, MASK),
        "email": "****@Mail.example",
        "city": "Lowford",
        "country": "Germany",
        "age_group": "[30-39]",
        "email_provider": "Mail.example",
    }


def test_masking_without_validation_drops_only_unmaskable_records(spark):
    maskable = [
        make_person(
            firstname=ABSENT,
            email="a@",
            address={"city": {"a": [1, "b c"]}, "country": None},
        )
    ]
    unmaskable = [
        make_person(email="nobody"),
        make_person(birthday="soon"),
        make_person(address=place(country=ABSENT)),
    ]
    masked_df = anonymize(decode_json(make_raw_df(spark, maskable + unmaskable)), 2025)
    assert collect_sorted_rows(masked_df, "email", "city", "country") == [
        ("****@", '{"a":[1,"b c"]}', None)
    ]


def test_policy_generates_joinable_tokens_and_drops_unlisted_columns(spark):
    format_variants = [
        make_person(phone="+1 23"),
        make_person(email="ADA@mail.example", phone="123"),
    ]
    typed_df = make_typed_df(spark, [*format_variants, make_person(email="nobody")])
    policy = Policy(
        {"email": Rule("email_token"), "phone": Rule("phone_token")},
        secret="made up for the test",
    )
    masked_df = apply_policy(typed_df, policy)
    salted_values = (
        f"{policy.secret}:{value}" for value in ("ada@mail.example", "123")
    )
    email_token, phone_token = (
        hashlib.sha256(text.encode()).hexdigest() for text in salted_values
    )
    assert collect_sorted_rows(masked_df) == [
        (None, None),
        (email_token, phone_token),
        (email_token, phone_token),
    ]
    assert policy.secret not in repr(policy)


@pytest.mark.parametrize(
    "make, complaint",
    [
        (lambda: Rule("blur"), "Unknown masking action"),
        (lambda: Rule("prefix"), "needs a size"),
        (lambda: Policy({"email": Rule("token")}), "needs a secret"),
        (lambda: Policy({"age": Rule("age_band", "birthday", 5)}), "needs a year"),
    ],
)
def test_invalid_policy_raises_value_error(make, complaint):
    with pytest.raises(ValueError, match=complaint):
        make()
