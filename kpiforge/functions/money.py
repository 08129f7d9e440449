"""Exact decimal money and percentage expressions.

Money is ``decimal(18,2)`` end to end. Products are rounded half away from zero
to the cent per line before any sum, and ratios are computed on decimals with
``try_divide`` so that a zero denominator yields NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def money(col: Column | str) -> Column:
    """Cast to ``decimal(18,2)``."""
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def line_amount(quantity: Column | str, unit_amount: Column | str) -> Column:
    """``quantity * unit_amount`` rounded half-up to the cent, as money."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    u = F.col(unit_amount) if isinstance(unit_amount, str) else unit_amount
    return F.round(q.cast("decimal(10,0)") * u.cast(MONEY), 2).cast(MONEY)


def pct(numerator: Column, denominator: Column, places: int) -> Column:
    """``round(100 * n / d, places)`` as a double; NULL when ``d`` is 0 or NULL.

    Both sides are taken as ``decimal(18,2)`` so the division and the half-up
    rounding happen on exact decimals, not on binary floating point.
    """
    ratio = F.try_divide(F.lit(100).cast("decimal(3,0)") * numerator.cast(MONEY), denominator.cast(MONEY))
    return F.round(ratio, places).cast("double")


def growth_pct(current: Column, earlier: Column, places: int = 1) -> Column:
    """``round(100 * (current / earlier - 1), places)``; NULL if earlier is NULL or 0."""
    return pct(current.cast(MONEY) - earlier.cast(MONEY), earlier, places)
