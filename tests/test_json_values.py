"""Strict JSON parsing, checked against Python's parser. The damaged texts are made up for the tests."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from maskline.functions import json_values as J
from tests.builders import make_df

TEXT_STRATEGY = st.text('ab "\\/\n:,;=.{}[]7é😀', max_size=6) | st.sampled_from(
    ["null", "true", "7", '{"a":1}', "\\" + "u0022"]
)
SCALAR_STRATEGY = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | TEXT_STRATEGY
)
VALUE_STRATEGY = st.recursive(
    SCALAR_STRATEGY,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(TEXT_STRATEGY, children, max_size=3),
)
OBJECT_STRATEGY = st.dictionaries(TEXT_STRATEGY, VALUE_STRATEGY, max_size=4)
HYPOTHESIS_SETTINGS = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def over(spark, texts, column_fn) -> list:
    df = make_df(spark, [(text,) for text in texts], "text string")
    return df.select(column_fn(F.col("text"))).toArrow()[0].to_pylist()


def parse_objects(spark, texts) -> list:
    def parse_to_map(text):
        members = J.parse_object(text)
        return F.map_from_arrays(
            J.member_names(members), F.transform(F.map_values(members), J.json_text)
        )

    return [
        None if members is None else {key: json.loads(value) for key, value in members}
        for members in over(spark, texts, parse_to_map)
    ]


def parse_arrays(spark, texts) -> list:
    arrays = over(
        spark,
        texts,
        lambda text: F.transform(J.parse_array_member(text, "data"), J.json_text),
    )
    return [
        None if array is None else [json.loads(element) for element in array]
        for array in arrays
    ]


def fully_escaped(value) -> str:
    """Serialize a value to JSON with extra whitespace and every string character Unicode-escaped."""
    if isinstance(value, str):
        code_units = value.encode("utf-16-be").hex(" ", 2).split()
        return '"' + "".join("\\u" + unit for unit in code_units) + '"'
    if isinstance(value, list):
        return "[ " + " ,\n".join(map(fully_escaped, value)) + " ]"
    if isinstance(value, dict):
        return (
            "{ "
            + " ,\t".join(
                f"{fully_escaped(k)} : {fully_escaped(v)}" for k, v in value.items()
            )
            + " }"
        )
    return json.dumps(value)


@HYPOTHESIS_SETTINGS
@given(st.lists(OBJECT_STRATEGY, min_size=30, max_size=30))
def test_objects_and_arrays_round_trip_regardless_of_formatting(spark, objects):
    for serialize in (json.dumps, fully_escaped):
        # Compare serialized JSON to distinguish 7 from 7.0 and 1 from true.
        assert json.dumps(parse_objects(spark, map(serialize, objects))) == json.dumps(
            objects
        )
        arrays = [list(members.values()) for members in objects]
        assert json.dumps(
            parse_arrays(spark, [serialize({"data": array}) for array in arrays])
        ) == json.dumps(arrays)


def test_parsing_truncated_or_mutated_json_matches_python(spark):
    valid_json = '{"a":"x\\"y","data":[1.5,{"b":null},"z"],"c":{"d":true}}'
    texts = [valid_json[:offset] for offset in range(len(valid_json))]
    for offset in range(len(valid_json) + 1):
        texts += [
            valid_json[:offset] + replacement + valid_json[offset + skip :]
            for replacement in ["", *'"\\,:[]{} 0\t']
            for skip in (0, 1)
        ]

    def parse_with_python(text):
        try:
            value = json.loads(text)
        except ValueError:
            return None
        return value if isinstance(value, dict) else None

    expected = [parse_with_python(text) for text in texts]
    assert parse_objects(spark, texts) == expected
    data = [(members or {}).get("data") for members in expected]
    assert parse_arrays(spark, texts) == [
        value if isinstance(value, list) else None for value in data
    ]


def test_rejects_non_objects_nonstandard_json_and_trailing_content(spark):
    invalid = [
        None,
        "",
        "null",
        "5",
        '"{}"',
        "[{}]",
        "{'data':[]}",
        '{"data":[NaN]}',
        '{"data":[]} // note',
    ]
    with_trailing_content = [
        '{"data":[]}' + suffix
        for suffix in ("]", "{}", ",{}", ',{"end":1}]', ',{"end":1}]}', " x")
    ]
    texts = invalid + with_trailing_content
    assert (
        parse_objects(spark, texts) == parse_arrays(spark, texts) == [None] * len(texts)
    )


def test_duplicate_key_keeps_last_value(spark):
    assert parse_objects(spark, ['{"a":1,"b":2,"a":null,"b":"x","a":"3"}']) == [
        {"a": "3", "b": "x"}
    ]
    bodies = [
        '{"data":[1],"data":[2]}',
        '{"data":5,"data":[2]}',
        '{"data":[1],"data":5}',
        '{"data":[1],"data":null}',
    ]
    assert parse_arrays(spark, bodies) == [[2], [2], None, None]


def test_canonical_text_matches_only_for_equivalent_objects(spark):
    equivalence_classes = [
        [
            '{"a":7,"b":"é"}',
            '{ "b" : ' + fully_escaped("é") + ', "a" : "7" }',
            '{"a":1,"b":"é","a":7}',
        ],
        ['{"a":7.0,"b":"é"}', '{"a":"7.0","b":"é"}'],
        ['{"a":7.5}', '{"a":7.50}', '{"a":"7.5"}'],
        ['{"a":75e-1}', '{"a":"75e-1"}'],
        *(
            [text]
            for text in [
                '{"a":0}',
                '{"a":-0}',
                '{"a":[0.5]}',
                '{"a":["0.5"]}',
                '{"a":[null]}',
            ]
        ),
        ['{"a":"7.50"}'],
        ['{"a":true}', '{"a":"true"}'],
        ['{"a":[1,{"x":"y"}]}', '{"a":[ 1, {"x" : "y"} ]}'],
        *(
            [text]
            for text in [
                '{"a":[{"x":"y"},1]}',
                '{"a":["1",{"x":"y"}]}',
                '{"a":[]}',
                '{"a":"[]"}',
            ]
        ),
        *(
            [text]
            for text in [
                "{}",
                '{"a":null}',
                '{"a":""}',
                '{"a":" "}',
                '{"a":"null"}',
                '{"":null}',
            ]
        ),
        *(
            [text]
            for text in [
                '{"a":"x","b":"y"}',
                '{"a":"x\\"; b\\"= y"}',
                '{"a\\"= x":null,"b":"y"}',
            ]
        ),
    ]
    texts = [
        text for equivalent_texts in equivalence_classes for text in equivalent_texts
    ]
    canonical = dict(
        zip(
            texts,
            over(spark, texts, lambda text: J.canonical_text(J.parse_object(text))),
        )
    )
    assert all(
        len({canonical[text] for text in equivalent_texts}) == 1
        for equivalent_texts in equivalence_classes
    )
    assert len(set(canonical.values())) == len(equivalence_classes)


def test_strings_are_not_coerced_to_other_types(spark):
    expected_types = {
        "7": "number",
        '"7"': "string",
        "-1e400": "number",
        "true": "boolean",
        '"true"': "string",
        "null": "null",
    }
    expected_types |= {"{}": "object", '"{}"': "string", "[]": "array", '""': "string"}
    texts = ['{"a":' + value + "}" for value in expected_types]
    assert over(
        spark, texts, lambda text: J.json_type(J.get_member(J.parse_object(text), "a"))
    ) == list(expected_types.values())
    numbers = over(
        spark,
        texts[:3],
        lambda text: J.number_value(J.get_member(J.parse_object(text), "a")),
    )
    assert numbers == [7.0, None, float("-inf")]


def test_nested_number_literals_are_preserved_except_for_trailing_zeros(spark):
    numbers = {
        literal: literal
        for literal in (
            "1e400",
            "-0",
            "0.0001",
            "12345678.5",
            "1E+2",
            "0." + "123" * 20,
        )
    }
    numbers |= {"7.500": "7.5", "7.00": "7.0", "100.0100e10": "100.01e10"}
    texts = [
        f'{{"a": [{literal} , {{"1.50 \\" 2.50": {literal}}}]}}' for literal in numbers
    ]
    arrays = over(
        spark, texts, lambda text: J.json_text(J.get_member(J.parse_object(text), "a"))
    )
    assert arrays == [
        f'[{normalized},{{"1.50 \\" 2.50":{normalized}}}]'
        for normalized in numbers.values()
    ]
    assert (
        parse_objects(
            spark, ["{1.5:2}", '{"a":01.5}', '{"a":1.}', '{"a":1.5.5}', '{"a":-}']
        )
        == [None] * 5
    )


def test_large_input_does_not_overflow_stack(spark):
    value = {"a": [*range(100_000), "\\" * 100_000, *["x"] * 100_000, 0.5]}
    assert parse_objects(spark, [json.dumps(value)]) == [value]
