"""Strict JSON parsing that distinguishes missing keys, nulls, strings and other values.

Parsing into a map of strings with `from_json` preserves unknown keys and distinguishes 7 from 7.0, but not the
number 7 from the string "7". To retain the type, a marker space is inserted after every double quote before
parsing. After a closing quote it is insignificant whitespace; after an opening quote it becomes the string's
first character. In the parsed map, only keys and string values therefore start with a space. Values in this
encoding are called *marked*, and the functions below decode them.

The parser would also convert floating-point literals to doubles, which changes their text and can collapse distinct
numbers. They are therefore quoted without a marker, which preserves their text apart from trailing zeros.

The variant type is not an alternative: it converts 7.0 to 7, rejects duplicate keys and accepts trailing text.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from maskline.functions.evaluation import bind

_MARKER = " "
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Non-float tokens: a simple string with trailing separators, a non-numeric character, an integer, or any string.
_NON_FLOAT_TOKEN_PATTERN = (
    r'"[^"]*(?<!\\)"[ ,:]*|[^"\d-]|(?:-?[1-9]\d*+|0)(?![.eE\d])|"(?:[^"\\]++|\\.)*+"'
)
# Captures the text before the next float, then its integer part, fraction without trailing zeros, and exponent.
_NEXT_FLOAT_PATTERN = (
    rf"\G((?:{_NON_FLOAT_TOKEN_PATTERN})*+)"
    r"(-?(?:[1-9]\d*+|0))(?:(\.\d(?:0*+[1-9])*+)0*+)?([eE][+-]?\d++)?(?=\s*+[,\]}])"
)


def parse_object(text: Column) -> Column:
    """Parse `text` into a marked map, or null if it is not one valid JSON object. Duplicate keys use the last value."""
    parsed = F.from_json(
        _wrap_with_sentinel(text), "array<map<string,string>>", _STRICT_JSON_OPTIONS
    )
    members = bind(
        parsed,
        lambda parts: F.when(F.get(parts, 1)["end"].isNotNull(), F.get(parts, 0)),
    )
    return bind(members, _deduplicate_keys)


def parse_array_member(text: Column, key: str) -> Column:
    """Parse the array at `key` into marked elements, or null if `text` is not one valid object with such an array."""
    # Fast path: parsing the array directly saves a pass over the text. It is used only if parsing fully succeeds.
    schema = f"parts array<struct<`{_MARKER}{key}`: array<string>, end: string>>, trouble string"
    fast_path = F.from_json(
        F.concat(F.lit('{"parts":'), _wrap_with_sentinel(text), F.lit("}")),
        schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "trouble"},
    )

    def extract_elements(parsed: Column) -> Column:
        is_valid = (
            parsed["trouble"].isNull() & F.get(parsed["parts"], 1)["end"].isNotNull()
        )
        fallback = bind(get_member(parse_object(text), key), _array_value)
        return F.when(is_valid, F.get(parsed["parts"], 0)[_MARKER + key]).otherwise(
            fallback
        )

    return bind(fast_path, extract_elements)


def get_member(members: Column, key: str) -> Column:
    """Return the marked value for `key`, or null if the key is missing or its value is null."""
    return members[_MARKER + key]


def has_member(members: Column, key: str) -> Column:
    """Check whether `key` is present, even with a null value. Null `members` returns false."""
    return members.isNotNull() & F.map_contains_key(members, _MARKER + key)


def member_names(members: Column) -> Column:
    """Return an object's keys with the markers removed."""
    return F.transform(F.map_keys(members), lambda key: _strip_string_markers(key))


def object_value(value: Column) -> Column:
    """Parse a marked value into a marked map, or null if it is not an object."""
    members = F.from_json(F.when(value.startswith("{"), value), "map<string,string>")
    return bind(members, _deduplicate_keys)


def string_value(value: Column) -> Column:
    """Decode a marked value or key as a string, or null if it is not a string."""
    return F.when(value.startswith(_MARKER), _strip_string_markers(value))


def number_value(value: Column) -> Column:
    """Decode a marked value as a double, or null if it is not a number."""
    return F.when(json_type(value) == "number", value.try_cast("double"))


def text_value(value: Column) -> Column:
    """Decode a marked value as text: strings are unquoted, null stays null, and other values become compact JSON."""
    return F.coalesce(string_value(value), _to_plain_json(value))


def json_text(value: Column) -> Column:
    """Serialize a marked value back to JSON."""
    quoted = F.btrim(F.to_json(F.array(_strip_string_markers(value))), F.lit("[]"))
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_MARKER), quoted)
        .otherwise(_to_plain_json(value))
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a marked value: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def canonical_text(members: Column, leave_out: Sequence[str] = ()) -> Column:
    """Build a canonical string that matches for two objects if and only if their keys and values are equal.

    Key order, whitespace and escaping are ignored. Scalars are compared as text, so 7 equals "7" but not 7.0,
    though the numbers 7.5 and 7.50 are equal. Nested arrays and objects are compared by content, in source order.
    """
    if leave_out:
        members = F.map_filter(
            members, lambda key, _: ~key.isin([_MARKER + name for name in leave_out])
        )
    entries = F.sort_array(F.map_entries(members))
    # In marked text, a quote is followed only by the marker, a number or one of ,:]} so these delimiters need no escaping.
    serialized = F.array_join(
        F.concat(entries["key"], entries["value"]), '";', null_replacement='"n'
    )
    # Give arrays and objects their own delimiters, then strip the marker so strings can match numbers and booleans.
    for prefix, delimiter in (("[", '"['), ("{", '"{'), (_MARKER, '";')):
        serialized = F.replace(serialized, F.lit('";' + prefix), F.lit(delimiter))
    return F.concat(serialized, F.lit('".'))


def _wrap_with_sentinel(text: Column) -> Column:
    """Add markers to `text` and wrap it in a JSON array, followed by a sentinel object.

    Spark stops parsing after the first value. The sentinel is the second element only if `text` is exactly one
    value, and marked input cannot spoof it because the sentinel's key has no marker.
    """
    quotes_replaced = F.regexp_replace(text, r"(?<!\\)((?:\\\\)*+)\\u0022", r'$1\\"')
    normalized = F.when(text.contains(r"\u0022"), quotes_replaced).otherwise(text)
    marked = F.regexp_replace(
        F.replace(normalized, F.lit('"'), F.lit('"' + _MARKER)),
        _NEXT_FLOAT_PATTERN,
        '$1"$2$3$4"',
    )
    return F.concat(F.lit("["), marked, F.lit(',{"end":1}]'))


def _to_plain_json(text: Column) -> Column:
    """Convert marked JSON to plain JSON by unquoting numbers and stripping markers."""
    return _strip_markers(F.regexp_replace(text, r'"(-?\d[^"]*+)"', "$1"))


def _strip_markers(text: Column) -> Column:
    return F.replace(text, F.lit('"' + _MARKER), F.lit('"'))


def _strip_string_markers(value: Column) -> Column:
    return _strip_markers(F.substr(value, F.lit(2)))


def _array_value(value: Column) -> Column:
    return F.from_json(F.when(value.startswith("["), value), "array<string>")


def _deduplicate_keys(members: Column) -> Column:
    keys = F.map_keys(members)
    distinct_keys = F.array_distinct(keys)

    def get_last_value(key: Column) -> Column:
        return F.element_at(
            F.map_values(members), -F.array_position(F.reverse(keys), key).cast("int")
        )

    deduplicated = F.map_from_arrays(
        distinct_keys, F.transform(distinct_keys, get_last_value)
    )
    return F.when(F.size(distinct_keys) < F.size(keys), deduplicated).otherwise(members)
