"""Monthly rollups and the period windows that run over them.

Windows here are ordered by month and, unless ``by`` names columns, are
unpartitioned. They always run after a monthly rollup, whose size is the
number of months (times the ``by`` groups), never the number of facts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.money import MONEY, growth_pct, pct


def monthly_rollup(
    lines: DataFrame, measures: dict[str, Column], by: Sequence[str] = (), month_col: str = "month_start"
) -> DataFrame:
    """Aggregate ``measures`` (name to aggregate expression) per month and ``by`` groups.

    The aggregate runs partially on each map task before its shuffle, so a
    month or group holding most rows costs no more than any other.
    """
    return lines.groupBy(month_col, *by).agg(*[expr.alias(name) for name, expr in measures.items()])


def monthly_counts(
    lines: DataFrame,
    column: str,
    labels: dict[str, str],
    sums: dict[str, Column] | None = None,
    by: Sequence[str] = (),
    month_col: str = "month_start",
) -> DataFrame:
    """One count column per listed value of ``column`` in one pass.

    ``labels`` maps output names to the exact values counted, so
    ``{"new_subscribers": "signup"}`` counts rows whose value is exactly
    ``signup``; other spellings count nowhere.
    """
    aggs = [F.count_if(F.col(column) == F.lit(value)).alias(name) for name, value in labels.items()]
    aggs += [expr.alias(name) for name, expr in (sums or {}).items()]
    return lines.groupBy(month_col, *by).agg(*aggs)


def month_grid(base: DataFrame, start: dt.date, end: dt.date, month_col: str = "month_start") -> DataFrame:
    """Each row of ``base`` repeated once per calendar month from ``start`` to ``end``."""
    first = dt.date(start.year, start.month, 1)
    months = F.explode(F.sequence(F.lit(first), F.lit(end), F.expr("interval 1 month")))
    return base.select(*base.columns, months.alias(month_col))


def fill_months(
    monthly: DataFrame,
    start: dt.date,
    end: dt.date,
    zero_cols: dict[str, str],
    by_values: DataFrame | None = None,
    month_col: str = "month_start",
) -> DataFrame:
    """Give every month (per ``by`` group, when given) a row, zero where nothing happened.

    ``zero_cols`` maps each filled column to the type of its zero. The grid
    is the groups seen times the calendar months, built by expanding each
    group row, and the join is between two monthly-sized frames.
    """
    base = by_values if by_values is not None else monthly.sparkSession.range(1).select()
    grid = month_grid(base, start, end, month_col)
    keys = list(grid.columns)
    # The groups may come from ``monthly`` itself, so its columns are renamed
    # before the join; group values may be NULL (an untagged group), so keys
    # match null-safely.
    right = monthly.select(*[F.col(c).alias(f"_r_{c}") for c in monthly.columns])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    filled = grid.join(right, cond, "left")
    return filled.select(
        *keys,
        *[F.coalesce(F.col(f"_r_{c}"), F.lit(0).cast(t)).alias(c) for c, t in zero_cols.items()],
        *[F.col(f"_r_{c}").alias(c) for c in monthly.columns if c not in keys and c not in zero_cols],
    )


def _ordered(by: Sequence[str], month_col: str):
    w = Window.orderBy(month_col) if not by else Window.partitionBy(*by).orderBy(month_col)
    return w


def period_growth(
    monthly: DataFrame, value: str, offset: int, name: str, by: Sequence[str] = (), month_col: str = "month_start"
) -> DataFrame:
    """``round(100 * (value / earlier - 1), 1)`` against the row ``offset`` rows back.

    Rows, not calendar months: after a month without a row it compares with
    whatever row came before. Fill the months first for calendar-true growth.
    """
    earlier = F.lag(value, offset).over(_ordered(by, month_col))
    return monthly.withColumn(name, growth_pct(F.col(value), earlier, 1))


def running_balance(
    monthly: DataFrame,
    deltas: dict[str, Column],
    by: Sequence[str] = (),
    month_col: str = "month_start",
) -> DataFrame:
    """Cumulative sums from the first month: name to delta expression."""
    w = _ordered(by, month_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumns({name: F.sum(expr).over(w) for name, expr in deltas.items()})


def churn_rate(
    monthly: DataFrame,
    closing: str,
    lost: str,
    opening_name: str = "active_subscribers_bom",
    rate_name: str = "churn_rate_pct",
    by: Sequence[str] = (),
    month_col: str = "month_start",
) -> DataFrame:
    """Opening balance is the previous closing one (0 first); rate ``round(100 * lost / opening, 2)``."""
    opening = F.coalesce(F.lag(closing, 1).over(_ordered(by, month_col)), F.lit(0).cast("bigint"))
    with_open = monthly.withColumn(opening_name, opening)
    return with_open.withColumn(rate_name, pct(F.col(lost), F.col(opening_name), 2))


def money_sum(col: str) -> Column:
    """Sum of a money column, kept as ``decimal(18,2)``."""
    return F.sum(col).cast(MONEY)
