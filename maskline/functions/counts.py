"""Arithmetic helpers for counts and probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that stays exact beyond a double's 53-bit precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum `amount` over the rows matching the optional `condition`, returning 0 if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(
        F.sum(amount if condition is None else F.when(condition, amount)), F.lit(0)
    )


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage with two decimal places, or null if `denominator` is 0.

    Rounds half up using integer division, because with doubles 201 out of 20,000 evaluates to just under 1.005.
    """
    return F.when(
        denominator > 0,
        integer_divide(numerator * 20_000 + denominator, denominator * 2) / 100.0,
    )


def remaining_percentage(percent: Column) -> Column:
    """Return 100 minus `percent`, rounded to two decimal places."""
    return F.round(100.0 - percent, 2)


def sigmoid(log_odds: Column) -> Column:
    """Convert `log_odds` to a probability."""
    return 1 / (1 + F.exp(-log_odds))
