"""Decode JSON and typed records into the common schema used by the rest of the load.

A *decoded* DataFrame keeps the caller's columns and adds these:

    record          the original record, as JSON text or a struct, for the quarantine
    is_object       whether the record is an object
    has             a struct with a presence flag for each of `CHECKED_KEYS`
    address_has     the same for `REQUIRED_ADDRESS_KEYS`; all false if the address is not an object
    firstname, lastname, email, phone, birthday
                    the value if it is a string, else null
    city, country   the address's values, as text
    other_fields    canonical serialization of all fields except the five strings above and the source id
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType, StructType

from maskline.functions import json_values as J
from maskline.functions.evaluation import evaluate_once

TEXT_FIELDS = ("firstname", "lastname", "email", "phone", "birthday")
KNOWN_KEYS = ("id", *TEXT_FIELDS, "gender", "address", "website", "image")

# The keys that a record and its address must have. A key with a null value counts as present.
REQUIRED_KEYS = ("firstname", "lastname", "email", "birthday", "address")
REQUIRED_ADDRESS_KEYS = ("street", "city", "country")
CHECKED_KEYS = (*REQUIRED_KEYS, "phone")

_JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class SchemaError(ValueError):
    """Raised when typed input is missing a required column or has a column of the wrong type."""


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse the JSON text in `record` into the marked maps `members` and `address_members` (see `json_values`)."""
    return raw_df.withColumn("members", _members()).withColumn(
        "address_members", _address_members()
    )


def decode_json(raw_df: DataFrame) -> DataFrame:
    """Decode the JSON text in `record`. All rows are kept, including malformed ones."""
    return parse_records(raw_df).withColumns(_decoded_json_columns())


def decode_elements(elements_df: DataFrame) -> DataFrame:
    """Decode the marked `element` column of unwrapped pages, whose JSON has already been validated."""
    parsed_df = elements_df.withColumn(
        "members", evaluate_once(J.object_value(F.col("element")))
    )
    return parsed_df.withColumn("address_members", _address_members()).withColumns(
        _decoded_json_columns()
    )


def decode_typed(
    typed_df: DataFrame, metadata_cols: Sequence[str] = ("seq", "fetched_at")
) -> DataFrame:
    """Decode typed records, treating null as absent. `metadata_cols` are not treated as record fields."""
    validate_typed_schema(typed_df.schema)
    if "phone" not in typed_df.columns:
        typed_df = typed_df.withColumn("phone", F.lit(None).cast("string"))
    record_cols = [name for name in typed_df.columns if name not in metadata_cols]
    address = F.col("address")
    return typed_df.withColumns(
        {
            "record": F.struct(*record_cols),
            "is_object": F.lit(True),
            "has": F.struct(
                *(F.col(key).isNotNull().alias(key) for key in CHECKED_KEYS)
            ),
            "address_has": F.struct(
                *(address[key].isNotNull().alias(key) for key in REQUIRED_ADDRESS_KEYS)
            ),
            "city": address["city"],
            "country": address["country"],
            "other_fields": canonical_row(
                typed_df.schema, leave_out=(*metadata_cols, "id", *TEXT_FIELDS)
            ),
        }
    )


def validate_typed_schema(schema: StructType) -> None:
    """Raise a `SchemaError` listing every missing or mistyped column, if there are any."""
    types = {field.name: field.dataType for field in schema}
    if isinstance(types.get("address"), StructType):
        types |= {f"address.{field.name}": field.dataType for field in types["address"]}
    required_cols = [
        *REQUIRED_KEYS,
        *(f"address.{key}" for key in REQUIRED_ADDRESS_KEYS),
    ]
    errors = [f"{name} is missing" for name in required_cols if name not in types]
    for name in (*required_cols, "phone"):
        expected_type = StructType if name == "address" else StringType
        if name in types and not isinstance(types[name], expected_type):
            errors.append(
                f"{name} is {types[name].simpleString()}, not {expected_type.typeName()}"
            )
    if errors:
        raise SchemaError("Cannot load these records: " + "; ".join(errors))


def canonical_row(schema: StructType, leave_out: Sequence[str]) -> Column:
    """Text that is equal for two typed rows exactly if they agree in all other columns. Null equals null."""
    values = [
        _normalize_negative_zero(F.col(field.name), field.dataType).alias(field.name)
        for field in schema
        if field.name not in leave_out
    ]
    return F.to_json(F.struct(*values), _JSON_TIMESTAMP_OPTIONS)


def flatten_json(raw_df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Flatten each record that is a JSON object into a typed row, listing its absent, null and unknown keys."""
    known_keys = F.lit(list(KNOWN_KEYS))
    present_keys = J.member_names(F.col("members"))
    address = F.col("address_members")
    key_lists = {
        "absent_keys": F.array_except(known_keys, present_keys),
        "null_keys": J.member_names(
            F.map_filter("members", lambda _, value: value.isNull())
        ),
        "extra_keys": F.array_except(present_keys, known_keys),
    }
    objects_df = decode_json(raw_df).filter(F.col("members").isNotNull())
    return objects_df.select(
        *passthrough_cols,
        *TEXT_FIELDS,
        *(
            J.string_value(J.get_member(address, name)).alias(name)
            for name in ("city", "country")
        ),
        *(
            J.number_value(J.get_member(address, name)).alias(name)
            for name in ("latitude", "longitude")
        ),
        *(
            F.array_join(F.sort_array(keys), ",").alias(name)
            for name, keys in key_lists.items()
        ),
    )


@cache
def _members() -> Column:
    return evaluate_once(J.parse_object(F.col("record")))


@cache
def _address_members() -> Column:
    return evaluate_once(J.object_value(J.get_member(F.col("members"), "address")))


@cache
def _decoded_json_columns() -> dict[str, Column]:
    members = F.col("members")
    address = F.col("address_members")
    return {
        "is_object": members.isNotNull(),
        "has": F.struct(
            *(J.has_member(members, key).alias(key) for key in CHECKED_KEYS)
        ),
        "address_has": F.struct(
            *(J.has_member(address, key).alias(key) for key in REQUIRED_ADDRESS_KEYS)
        ),
        **{name: J.string_value(J.get_member(members, name)) for name in TEXT_FIELDS},
        **{
            name: J.text_value(J.get_member(address, name))
            for name in ("city", "country")
        },
        "other_fields": F.concat(
            J.canonical_text(members, leave_out=("id", "address", *TEXT_FIELDS)),
            J.canonical_text(address),
        ),
    }


def _normalize_negative_zero(value: Column, data_type: DataType) -> Column:
    """Replace -0.0 with 0.0 in `value`, since they compare as equal but serialize differently."""
    if isinstance(data_type, (FloatType, DoubleType)):
        return value + 0.0
    if isinstance(data_type, StructType):
        fields = [
            _normalize_negative_zero(value[field.name], field.dataType).alias(
                field.name
            )
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value
