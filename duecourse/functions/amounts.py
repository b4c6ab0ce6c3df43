"""Arithmetic on money and counts. Money is never a double, so sums do not depend on row order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

UNITS_PER_CURRENCY = 10_000


def null_to_zero(amount: Column) -> Column:
    """Replace null with zero."""
    return coalesce(amount, lit(0))


def floor_at_zero(amount: Column) -> Column:
    """Replace null and negative amounts with zero."""
    return greatest(amount, lit(0))


def clip_upper(amount: Column, cap: Decimal | None) -> Column:
    """Clip amounts to at most ``cap``, preserving nulls. No-op if ``cap`` is None."""
    return (
        amount if cap is None else when(amount > lit(cap), lit(cap)).otherwise(amount)
    )


def to_units(amount: Column) -> Column:
    """Convert money with up to four decimal places to integer ten-thousandths for faster sums."""
    return (amount * UNITS_PER_CURRENCY).cast("long")


def to_money(units: Column, divided_by: Column | None = None) -> Column:
    """Convert ten-thousandths, or their mean, to money rounded once to cents, half away from zero.

    Integer division by ``divided_by`` truncates, so it cannot cross a half-cent boundary. Decimal
    division would round, and double rounding can be off by a cent in very large groups.
    """
    if divided_by is not None:
        units = call_function("div", units, divided_by)
    return F.round(units * lit(1 / Decimal(UNITS_PER_CURRENCY)), 2)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator)


def bounded_mean(value: Column) -> Column:
    """Return the mean, clamped to the input's min and max to guard against floating-point error."""
    return least(greatest(avg(value), F.min(value)), F.max(value))
