"""Exact decimal arithmetic and formatting for monetary amounts."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"
TOTAL = "decimal(28,4)"
PAYABLE = "decimal(28,2)"
RATE = "decimal(9,6)"


def or_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0))


def sum_columns(*amounts: Column | str) -> Column:
    """Sum the columns row-wise, treating nulls as 0."""
    return reduce(operator.add, map(or_zero, amounts)).cast(TOTAL)


def total(amount: Column | str) -> Column:
    """Return the aggregate sum, or null if every amount is null."""
    return F.sum(amount).cast(TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the aggregate sum, or 0 if every amount is null."""
    return or_zero(F.sum(amount)).cast(TOTAL)


def split_earnings_and_clawbacks(amount: str) -> dict[str, Column]:
    """Split an amount into its positive and negative parts. Both are 0 if the amount is null."""
    return {
        "earned": F.greatest(amount, F.lit(0)),
        "clawed_back": F.least(amount, F.lit(0)),
    }


def round_to_pence(amount: Column | str) -> Column:
    """Round to two decimal places using HALF_UP (ties round away from zero)."""
    return F.round(amount, 2).cast(PAYABLE)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def accounting_text(amount: Column) -> Column:
    """Format an amount as ``1,234.50``, or ``(1,234.50)`` if it is negative."""
    formatted = F.format_number(F.abs(round_to_pence(amount)), 2)
    return F.when(amount < 0, F.concat(F.lit("("), formatted, F.lit(")"))).otherwise(
        formatted
    )


def percent_text(percent: Column) -> Column:
    """Format a percentage without trailing zeros, e.g. ``20%`` or ``17.5%``."""
    return F.concat(
        F.regexp_replace(percent.cast("string"), r"\.0*$|(\.\d*?)0+$", "$1"), F.lit("%")
    )
