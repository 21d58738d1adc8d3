"""Small tables full of odd values, ties and hot keys. All values and all damaged JSON are made up for the tests."""

import json
from random import Random

from tests.builders import (
    ABSENT,
    at,
    make_masked_row,
    make_person,
    place,
    make_response,
)

_NAMES = [
    "ann",
    "ANN",
    "anne",
    "mary ANN",
    " bob",
    "",
    "ßeta",
    "ΟΔΟΣ",
    "İris",
    "ǆo",
    'say "hi" ',
    "12",
    "𝒜my",
    None,
]
_EMAILS = [
    "a@b.c@d",
    "a@b@c.d",
    " x@y.z\n",
    "nobody",
    "",
    "x@",
    "É@GMAIL.example",
    None,
]
_PHONES = ["+49 (30) 123-456", "4930123456", "٣٣٣٣٣٣٣4", "n/a", "", "123", None]
_BIRTHDAYS = [
    "1965-12-31",
    "1966-1-1",
    "1966-01- 1",
    "1925-01-01",
    "2026-01-01",
    "0001-01-01",
    "1582-10-10",
]
_BAD_BIRTHDAYS = ["2021-02-30", "0000-01-01", "1990-01-01\n", "01.02.1990", "", None]
_COUNTRIES = [
    "Germany",
    "Germany",
    "germany",
    "Germany ",
    "",
    "a: b",
    "a; b",
    "x/y=z",
    "Ünd",
    "😀",
    "�",
    None,
]
_CITIES = [
    "Lowford",
    "Highford",
    "",
    "5 Mill Lane",
    "x@y",
    "****",
    "long" * 9_000,
    None,
]
_LABELS = [
    "[30-39]",
    "[60-69]",
    "[100-109]",
    "[0-9]",
    "[-10--1]",
    "[630-639]",
    "[65+]",
    "[060-069]",
    "x70",
    "",
    None,
]
_PROVIDERS = [
    "gmail.example",
    "gmail.example",
    "GMAIL.example",
    "mail.example",
    "a.b c",
    "",
    None,
]
_STATUSES = [200, 200, 200, 200, 204, 302, 404, 429, 500, 501, 502, 503, 504, None]


def generate_edge_case_rows() -> dict[str, list]:
    rng = Random(7)
    seqs = rng.sample(range(-(2**40), 2**40), 600)
    runs = [
        (1, 400, 5),
        (2, 120, 50),
        (3, 0, 5),
        (4, 10, 0),
        (5, -3, 5),
        (6, 1, 1000),
        (7, 9, 3),
        (2**40, 11, 5),
    ]
    return {
        "fetch_runs": [
            (run_id, at(), total, chunk_size) for run_id, total, chunk_size in runs
        ],
        "api_responses": _random_responses(rng),
        "raw_records": [
            (seq, _random_timestamp(rng), _random_record_text(rng)) for seq in seqs
        ],
        "typed_records": [
            {
                "seq": seq,
                "fetched_at": _random_timestamp(rng),
                **_random_typed_record(rng),
            }
            for seq in seqs
        ],
        "persons": [_random_stored_row(rng, row_id) for row_id in seqs],
        "pair_reviews": [
            (
                review_id,
                rng.choice([seqs[0], seq, -1]),
                seq,
                at(days=review_id % 40),
                rng.choice([True, False, None]),
            )
            for review_id, seq in enumerate(seqs[:120])
        ],
    }


def _random_timestamp(rng: Random):
    return at(
        days=rng.choice([0, 1, 13, 14, 20, 21]),
        minutes=rng.choice([0, 0, 30, 60, 91, 1439.99]),
    )


def _random_typed_record(rng: Random) -> dict:
    def sample_value(default, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.3 else default

    if rng.random() < 1 / 3:
        return make_person(
            id=rng.randrange(9),
            email=rng.choice(["hot@gmail.example", "HOT@gmail.example"]),
        )
    user_no = rng.randrange(90)
    address = place(
        id=rng.choice([7, 7, 7, 8]),
        city=sample_value("Lowford", _CITIES),
        country=sample_value("Germany", _COUNTRIES),
        zipcode=sample_value("12345", ["AB 1", "", "7", None]),
        latitude=sample_value(float(user_no), [0.0, -0.0, 999.0, None]),
        longitude=sample_value(float(user_no % 7), [0.0, -180.0, None]),
    )
    return make_person(
        firstname=sample_value("Ada", _NAMES),
        lastname=sample_value("Quill", _NAMES),
        email=sample_value(
            f"user{user_no}@{'gmail' if user_no % 2 else 'mail'}.example", _EMAILS
        ),
        phone=sample_value(f"+1 555 {user_no + rng.randrange(2):04d}", _PHONES),
        birthday=sample_value(
            f"{1930 + user_no // 9 * 9}-01-01", _BIRTHDAYS + _BAD_BIRTHDAYS
        ),
        address=address if rng.random() < 0.97 else None,
    )


def _random_json_record(rng: Random):
    record = _random_typed_record(rng)
    random_value = rng.random()
    if random_value < 0.05:
        return rng.choice(
            [
                None,
                5,
                "5",
                True,
                "true",
                "null",
                [],
                [record],
                json.dumps(record),
                {},
                "",
            ]
        )
    if random_value < 0.25:
        key = rng.choice([*record, "Email", "tags", 'odd "key" ', ""])
        record = make_person(
            **{
                **record,
                key: rng.choice(
                    [ABSENT, None, 7, "7", 7.0, False, [1, "a"], {"b": "c"}]
                ),
            }
        )
    elif random_value < 0.35 and record["address"]:
        key = rng.choice(["id", "city", "country", "street", "latitude"])
        record["address"] = place(
            **{**record["address"], key: rng.choice([ABSENT, 7, "7", 7.0, ["x y"]])}
        )
    elif random_value < 0.37:
        record["address"] = json.dumps(place())
    return dict(rng.sample(list(record.items()), len(record)))


def _random_record_text(rng: Random) -> str | None:
    text = json.dumps(
        _random_json_record(rng),
        ensure_ascii=rng.random() < 0.5,
        indent=rng.choice([None, 1]),
    )
    malformed = [
        None,
        "",
        " \t",
        text[:-9],
        text + "]",
        text + text,
        text[:-1] + ', "email": "again@mail.example"}',
    ]
    return rng.choice(malformed) if rng.random() < 0.1 else text


def _random_responses(rng: Random) -> list[dict]:
    rows = [make_response(0, run_id=6, data=[make_person()])]
    requests = [(1, page) for page in range(-1, 70)] + [
        (run, page) for run in (2, 3, 99, 2**40) for page in range(4)
    ]
    for run_id, page_no in requests:
        for attempt in rng.sample(range(6), rng.randrange(5)):
            valid_body = json.dumps(
                {
                    "total": 9,
                    "data": [
                        _random_json_record(rng) for _ in range(rng.randrange(14))
                    ],
                }
            )
            malformed = [
                None,
                "",
                "<html>",
                valid_body[:-3],
                valid_body + "}",
                '{"data":null}',
                '{"data":"[1]"}',
                "{}",
                "[]",
            ]
            body = rng.choice(malformed) if rng.random() < 0.2 else valid_body
            timing = {
                "received_at": _random_timestamp(rng),
                "elapsed_ms": rng.choice([None, 5, 5, rng.randrange(999)]),
            }
            row = make_response(
                page_no,
                attempt,
                rng.choice(_STATUSES),
                run_id=run_id,
                body=body,
                **timing,
            )
            rows += [row] * rng.choice([1, 1, 1, 2])
    rows += [rows[0]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _random_stored_row(rng: Random, row_id: int) -> dict:
    if rng.random() < 1 / 3:
        return make_masked_row(row_id)
    choices = {
        "city": _CITIES,
        "country": _COUNTRIES,
        "age_group": _LABELS,
        "email_provider": _PROVIDERS,
    }
    # Skew sampling toward earlier values so that group sizes vary.
    overrides = {
        name: values[int(len(values) * rng.random() ** 3)]
        for name, values in choices.items()
    }
    row = make_masked_row(row_id, **overrides)
    if rng.random() < 0.1:
        row[rng.choice(["firstname", "email", "image"])] = rng.choice(
            [None, "", "it's\n ", "**** "]
        )
    return row
