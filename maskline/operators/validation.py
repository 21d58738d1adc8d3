"""Validation rules for decoded records. Each rule evaluates to true or false, never null."""

from collections.abc import Mapping, Sequence
from functools import cache, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskline.functions.ages import is_birthday
from maskline.functions.evaluation import evaluate_once
from maskline.functions.text import is_email
from maskline.operators.decoding import REQUIRED_ADDRESS_KEYS, REQUIRED_KEYS

VALID = "valid"
NOT_OBJECT = "not_object"
MALFORMED = "malformed"


def has_keys(presence_col: str, required_keys: Sequence[str]) -> Column:
    """Return whether the struct `presence_col` ('has' or 'address_has') flags all `required_keys` as present."""
    return reduce(and_, (F.col(f"{presence_col}.{key}") for key in required_keys))


def validation_failure_conditions() -> dict[str, Column]:
    """Return the condition for each rejection reason, in order of precedence."""
    return {
        NOT_OBJECT: ~F.col("is_object"),
        "missing_field": ~has_keys("has", REQUIRED_KEYS),
        "bad_email": ~is_email(F.col("email")),
        "bad_birthday": ~is_birthday(F.col("birthday")),
        "bad_address": ~has_keys("address_has", REQUIRED_ADDRESS_KEYS),
    }


def cleaning_failure_conditions() -> dict[str, Column]:
    """Return the conditions under which a valid record cannot be cleaned because a text field is not a string."""
    return {
        "bad_name": F.col("firstname").isNull() | F.col("lastname").isNull(),
        "bad_phone": F.col("has.phone") & F.col("phone").isNull(),
    }


def validate(
    decoded: DataFrame, failure_conditions: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add `verdict`: the first matching failure reason, or 'valid'. Uses `validation_failure_conditions` by default."""
    return decoded.withColumn(
        "verdict", _verdict(failure_conditions or validation_failure_conditions())
    )


def validate_for_load(decoded: DataFrame) -> DataFrame:
    """Like `validate`, but a valid record that cannot be cleaned gets the verdict 'malformed'."""
    return decoded.withColumn("verdict", _load_verdict())


def is_valid() -> Column:
    return F.col("verdict") == VALID


def _verdict(failure_conditions: Mapping[str, Column]) -> Column:
    return evaluate_once(
        F.coalesce(
            *(
                F.when(condition, reason)
                for reason, condition in failure_conditions.items()
            ),
            F.lit(VALID),
        )
    )


@cache
def _load_verdict() -> Column:
    return _verdict(
        {
            **validation_failure_conditions(),
            MALFORMED: reduce(or_, cleaning_failure_conditions().values()),
        }
    )
