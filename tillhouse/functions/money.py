"""Exact money arithmetic for amounts stored as doubles.

Floating-point sums depend on the order of addition, and therefore on how Spark partitions the
data. To keep totals deterministic, amounts are rounded to whole cents and summed as integers.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, rint, when

MONEY = "decimal(38,2)"

_SPLIT_BASE = 10**9


def cents(amount: str) -> Column:
    """Convert to cents, rounding half away from zero. Return null for NaN or magnitudes >= 1e16.

    Casting a double to a decimal goes through a string and is slow, so it is only used where
    floating-point rounding is unreliable: amounts near half a cent and very large amounts.
    """
    value = col(amount)
    rounded = rint(value * 100)
    is_safe_to_round = (F.abs(value) < 1e9) & (F.abs(value * 100 - rounded) < 0.49)
    exact = value.try_cast("decimal(18,2)") * 100
    return when(is_safe_to_round, rounded.cast("bigint")).otherwise(
        exact.cast("bigint")
    )


def sum_cents(amount_cents: Column) -> Column:
    """Aggregate cents to an exact `MONEY` total, or null if there are no values.

    High and low digits are summed separately. This avoids the overflow that a few huge amounts
    would cause in a single bigint sum, and is several times faster than a decimal sum.
    """
    high = F.sum(call_function("div", amount_cents, lit(_SPLIT_BASE)))
    low = F.sum(amount_cents % _SPLIT_BASE)
    return ((high.cast("decimal(20,0)") * _SPLIT_BASE + low) * Decimal("0.01")).cast(
        MONEY
    )


def money_sum(amount: str) -> Column:
    """Aggregate a column of doubles to an exact `MONEY` total."""
    return sum_cents(cents(amount))


def line_cents(quantity: str, price: str) -> Column:
    """Return quantity times the rounded price in cents, as a decimal since it may exceed 64 bits."""
    return cents(price).cast("decimal(18,0)") * col(quantity)


def from_cents(amount_cents: Column) -> Column:
    """Convert cents to a double amount for display."""
    return amount_cents.cast("double") / 100
