"""Exact arithmetic on monetary amounts with four decimal places."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(19, 4)
WIDE_MONEY = DecimalType(38, 4)

_SMALLEST_AMOUNT = Decimal("0.0001")
_SCALE_FACTOR = 10_000


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY)


def money_sum_if(
    condition: Column, amount: Column, result_type: DecimalType = MONEY
) -> Column:
    """Sum the amounts in rows matching ``condition``, returning 0 if there are none."""
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0)).cast(result_type)


def divide_integral(dividend: Column, divisor: Column) -> Column:
    """Divide and truncate toward zero to an integer, returning null if the divisor is 0."""
    return F.call_function("div", dividend, F.when(divisor != 0, divisor))


def divide_money(amount: Column, divisor: Column) -> Column:
    """Divide and truncate toward zero to four decimal places, returning null if the divisor is 0.

    Spark's built-in decimal division rounds to the nearest value: 100 / 339 would give 0.2950,
    whereas the accounting records show 0.2949.
    """
    return (divide_integral(amount * _SCALE_FACTOR, divisor) * _SMALLEST_AMOUNT).cast(
        MONEY
    )


def prorate(amount: Column, part: Column, total: Column) -> Column:
    """Return ``amount * part / total`` truncated to four decimals, or null if ``total`` is 0."""
    # Scale to integers so the product can use all 38 digits of precision.
    amount, part, total = (
        (value * _SCALE_FACTOR).cast("decimal(38,0)") for value in (amount, part, total)
    )
    return (divide_integral(amount * part, total) * _SMALLEST_AMOUNT).cast(MONEY)
