"""Exact money arithmetic.

Amounts are stored as doubles but summed as decimals, so totals do not pick
up binary rounding error, then rounded half away from zero to cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any single amount with micro-cent precision; the sum of a
# decimal(28,6) widens to decimal(38,6).
EXACT = "decimal(28,6)"


def exact(amount: Column) -> Column:
    """The amount as a decimal; null if it is too large to be one."""
    return amount.try_cast(EXACT)


def exact_sum(amount: Column) -> Column:
    """Sum of the non-null amounts as a decimal; null when all are null."""
    return F.sum(exact(amount))


def cents(value: Column) -> Column:
    """Round a decimal to 2 places, halves away from zero, as a double."""
    return F.round(value, 2).cast("double")


def money_sum(amount: Column) -> Column:
    """Exact sum of the non-null amounts in cents; null when all are null."""
    return cents(exact_sum(amount))


def money_sum_or_zero(amount: Column) -> Column:
    return F.coalesce(money_sum(amount), F.lit(0.0))


def line_total(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit price, computed exactly and rounded to cents."""
    return cents(quantity.try_cast("decimal(12,0)") * exact(unit_price))
