"""Governed gross margin and revenue slices.

Margin is always a ratio of sums, ``round(100 * (revenue - cogs) / revenue, 2)``,
never an average of smaller margins. Every slice aggregates the fact lines
first and only then joins a lookup for its labels, so the join sees one row
per group rather than one per line and the lines are never shuffled for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions import sqltext as _q
from kpiforge.functions.calendar import fiscal_period
from kpiforge.functions.money import MONEY, growth_pct, pct
from kpiforge.operators.periods import fill_months, money_sum, period_growth


def margin_measures(units: bool = False) -> dict[str, Column]:
    m = {"revenue": money_sum("revenue"), "cogs": money_sum("cogs")}
    if units:
        m["units_sold"] = F.sum(F.col("quantity").cast("bigint"))
    return m


def with_margin(df: DataFrame, name: str = "gross_margin_pct") -> DataFrame:
    """Add ``round(100 * (revenue - cogs) / revenue, 2)``; NULL on zero revenue."""
    return df.withColumn(name, pct(F.col("revenue") - F.col("cogs"), F.col("revenue"), 2))


def gross_margin_by(
    lines: DataFrame,
    by: Sequence[str] = (),
    lookup: DataFrame | None = None,
    lookup_cols: Sequence[str] = (),
    units: bool = False,
) -> DataFrame:
    """Margin over all ``lines``, or per ``by`` group with labels from ``lookup``.

    Lines whose group value is NULL form their own group; labels are NULL for
    that group and for ids the lookup lacks.
    """
    grouped = lines.groupBy(*by).agg(*[e.alias(n) for n, e in margin_measures(units).items()])
    if lookup is not None and by:
        grouped = grouped.join(lookup.select(*by, *lookup_cols), list(by), "left")
    out = with_margin(grouped)
    cols = [*by, *lookup_cols, "revenue", "cogs", "gross_margin_pct"] + (["units_sold"] if units else [])
    return out.select(*cols)


def margin_bridge(lines: DataFrame) -> DataFrame:
    """Why gross margin moved from one month with sales to the next, in percentage points per product.

    ``price_effect`` and ``cost_effect`` come from the product's own unit price and unit cost,
    ``mix_effect`` from its share of revenue. A month's total effects add up to its change in margin.
    """
    per = lines.groupBy("month_start", "product_id").agg(
        *[e.cast("double").alias(n) for n, e in zip("rcq", margin_measures(True).values())])
    # One row per month: its totals, those of the month before and the month after.
    in_order = Window.orderBy("month_start")
    months = lines.groupBy("month_start").agg(
        *[e.cast("double").alias(n) for n, e in zip(("t1", "all_cogs"), margin_measures().values())]
    ).withColumn("m1", F.try_divide(F.col("t1") - F.col("all_cogs"), F.col("t1"))).select(
        "month_start", "t1", F.lag("t1").over(in_order).alias("t0"), F.lag("m1").over(in_order).alias("m0"),
        F.lag("month_start").over(in_order).alias("before"))

    # Each figure counts once for its own month and once, as the earlier value, for the next.
    none = F.lit(0.0)
    own = per.select("month_start", "product_id", *[F.col(c).alias(f"{c}1") for c in "rcq"],
                     *[none.alias(f"{c}0") for c in "rcq"])
    earlier = per.withColumnRenamed("month_start", "before").join(months.select("before", "month_start"), "before").select(
        "month_start", "product_id", *[none.alias(f"{c}1") for c in "rcq"], *[F.col(c).alias(f"{c}0") for c in "rcq"])
    measures = [f"{c}{i}" for c in "rcq" for i in (0, 1)]
    both = own.unionByName(earlier).groupBy("month_start", "product_id").agg(*[F.sum(m).alias(m) for m in measures])
    both = both.join(months.filter("before IS NOT NULL"), "month_start")

    r0, r1, c0, c1, q0, q1, t0, t1, m0 = (F.col(c) for c in ("r0", "r1", "c0", "c1", "q0", "q1", "t0", "t1", "m0"))
    comparable = (r0 != 0) & (q0 != 0)
    growth = F.try_divide(q1, q0)
    price = F.when(comparable, F.try_divide(100 * c0 * (F.try_divide(r1, r0) - growth), t1)).otherwise(none)
    cost = F.when(comparable, F.try_divide(100 * (c0 * growth - c1), t1)).otherwise(none)
    total = 100 * (
        F.try_divide(r1 - c1, t1) - F.try_divide(r0 - c0, t0) - m0 * (F.try_divide(r1, t1) - F.try_divide(r0, t0)))
    effects = {"price_effect": price, "cost_effect": cost, "mix_effect": total - price - cost, "total_effect": total}
    known = (t0 != 0) & (t1 != 0)
    return both.select(
        "month_start", "product_id", *[F.when(known, F.round(e, 4)).alias(n) for n, e in effects.items()])


def monthly_revenue_by_channel(lines: DataFrame) -> DataFrame:
    """Per month and channel: revenue, cogs, units and the channel's share of the month."""
    per = lines.groupBy("month_start", "channel_id").agg(*[e.alias(n) for n, e in margin_measures(True).items()])
    month_total = F.sum("revenue").over(Window.partitionBy("month_start"))
    return per.withColumn("revenue_share_pct", pct(F.col("revenue"), month_total, 2)).select(
        "month_start", "channel_id", "revenue", "cogs", "units_sold", "revenue_share_pct"
    )


def monthly_revenue_by_region(lines: DataFrame, geo: DataFrame) -> DataFrame:
    """Per month and sales region of the shipping geography; untagged lines form the NULL region.

    Lines are first reduced to month and ``geo_id``, the lookup is joined to
    that small result, and the regions are summed from it.
    """
    per_geo = lines.groupBy("month_start", "geo_id").agg(*[e.alias(n) for n, e in margin_measures(True).items()])
    labelled = per_geo.join(geo.select("geo_id", "region"), "geo_id", "left")
    per_region = labelled.groupBy("month_start", "region").agg(
        money_sum("revenue").alias("revenue"),
        money_sum("cogs").alias("cogs"),
        F.sum("units_sold").alias("units_sold"),
    )
    return with_margin(per_region).select(
        "month_start", "region", "revenue", "cogs", "gross_margin_pct", "units_sold"
    )


def revenue_growth_calendar_true(spark: SparkSession, lines: DataFrame, start, end) -> DataFrame:
    """Growth against true calendar months; months without sales count as zero revenue."""
    monthly = lines.groupBy("month_start").agg(money_sum("revenue").alias("revenue"))
    filled = fill_months(monthly, start, end, {"revenue": "decimal(18,2)"})
    filled = period_growth(filled, "revenue", 1, "revenue_mom_pct")
    filled = period_growth(filled, "revenue", 12, "revenue_yoy_pct")
    return filled.select("month_start", "revenue", "revenue_mom_pct", "revenue_yoy_pct").orderBy("month_start")


def revenue_growth_by_channel(lines: DataFrame) -> DataFrame:
    """Row-based MoM and YoY growth computed separately within each channel."""
    monthly = lines.groupBy("channel_id", "month_start").agg(money_sum("revenue").alias("revenue"))
    monthly = period_growth(monthly, "revenue", 1, "revenue_mom_pct", by=["channel_id"])
    monthly = period_growth(monthly, "revenue", 12, "revenue_yoy_pct", by=["channel_id"])
    return monthly.select("channel_id", "month_start", "revenue", "revenue_mom_pct", "revenue_yoy_pct")


def quarterly_revenue_summary(lines: DataFrame) -> DataFrame:
    """Fiscal-quarter rollup with quarter-over-quarter growth against the previous calendar quarter."""
    q = lines.withColumns(
        {
            "fiscal_period": fiscal_period("order_date"),
            "_q": F.year("order_date") * 4 + F.quarter("order_date") - 1,
        }
    )
    per = q.groupBy("fiscal_period", "_q").agg(*[e.alias(n) for n, e in margin_measures(True).items()])
    ordered = Window.orderBy("_q")
    prev_q = F.lag("_q").over(ordered)
    prev_rev = F.lag("revenue").over(ordered)
    earlier = F.when(prev_q == F.col("_q") - 1, prev_rev)
    per = per.withColumns(
        {
            "gross_profit": (F.col("revenue") - F.col("cogs")).cast(MONEY),
            "revenue_qoq_pct": growth_pct(F.col("revenue"), earlier, 1),
        }
    )
    per = per.withColumn("gross_margin_pct", pct(F.col("gross_profit"), F.col("revenue"), 2))
    return per.select(
        "fiscal_period", "revenue", "cogs", "gross_profit", "gross_margin_pct", "units_sold", "revenue_qoq_pct"
    ).orderBy("fiscal_period")


def discount_depth_by_month(lines: DataFrame) -> DataFrame:
    """Discount given away per month and its share of list-price revenue.

    The discount is informational: revenue is already net of it and is never
    reduced again; ``gross_list = revenue + discount_given``.
    """
    per = lines.groupBy("month_start").agg(
        money_sum("revenue").alias("revenue"),
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("discount_amount")).cast(MONEY).alias("discount_given"),
        F.count_if(F.col("discount_amount") > 0).alias("discounted_lines"),
    )
    per = per.withColumn("gross_list", (F.col("revenue") + F.col("discount_given")).cast(MONEY))
    return per.withColumn("discount_pct", pct(F.col("discount_given"), F.col("gross_list"), 2)).select(
        "month_start", "revenue", "discount_given", "gross_list", "discount_pct", "discounted_lines"
    )


def cogs_variance_vs_standard(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Line cost of goods against catalogue standard cost, per month and product.

    Lines are reduced to month and product first; the standard cost is then
    units times the catalogue cost. Products missing from the catalogue drop out.
    """
    per = lines.groupBy("month_start", "product_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units_sold"),
        money_sum("cogs").alias("line_cogs"),
    )
    std = products.select("product_id", F.col("unit_cost").alias("_std_cost"))
    joined = per.join(std, "product_id", "inner")
    joined = joined.withColumn(
        "standard_cogs", (F.col("units_sold").cast("decimal(20,0)") * F.col("_std_cost")).cast(MONEY)
    )
    return joined.select(
        "month_start",
        "product_id",
        "units_sold",
        "line_cogs",
        "standard_cogs",
        (F.col("line_cogs") - F.col("standard_cogs")).cast(MONEY).alias("variance"),
    )


# Plain-SQL restatements of the slices over the raw tables.
_SUMS = "CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, CAST(sum(cogs) AS DECIMAL(18,2)) AS cogs"
_MARGIN = _q.money_pct("revenue - cogs", "revenue", 2)

GROSS_MARGIN_OVERALL_SQL = f"""
WITH {_q.STAGED_ORDERS}, {_q.LINES}, t AS (SELECT {_SUMS} FROM lines)
SELECT revenue, cogs, {_MARGIN} AS gross_margin_pct FROM t
"""

GROSS_MARGIN_BY_GEOGRAPHY_SQL = f"""
WITH {_q.STAGED_ORDERS}, {_q.LINES}, t AS (SELECT geo_id, {_SUMS} FROM lines GROUP BY geo_id)
SELECT t.geo_id, g.country, g.region, revenue, cogs, {_MARGIN} AS gross_margin_pct
FROM t LEFT JOIN geo g ON g.geo_id = t.geo_id
"""

GROSS_MARGIN_BY_CHANNEL_SQL = f"""
WITH {_q.STAGED_ORDERS}, {_q.LINES},
t AS (SELECT channel_id, {_SUMS}, CAST(sum(quantity) AS BIGINT) AS units_sold FROM lines GROUP BY channel_id)
SELECT t.channel_id, c.channel_name, revenue, cogs, {_MARGIN} AS gross_margin_pct, units_sold
FROM t LEFT JOIN channels c ON c.channel_id = t.channel_id
"""

GROSS_MARGIN_BY_PRODUCT_SQL = f"""
WITH {_q.STAGED_ORDERS}, {_q.LINES},
t AS (SELECT product_id, {_SUMS}, CAST(sum(quantity) AS BIGINT) AS units_sold FROM lines GROUP BY product_id)
SELECT t.product_id, p.ring_model, p.color, revenue, cogs, {_MARGIN} AS gross_margin_pct, units_sold
FROM t LEFT JOIN products p ON p.product_id = t.product_id
"""

MONTHLY_REVENUE_BY_CHANNEL_SQL = f"""
WITH {_q.STAGED_ORDERS}, {_q.LINES},
t AS (
    SELECT month_start, channel_id, {_SUMS}, CAST(sum(quantity) AS BIGINT) AS units_sold
    FROM lines GROUP BY month_start, channel_id
),
w AS (SELECT *, sum(revenue) OVER (PARTITION BY month_start) AS month_revenue FROM t)
SELECT month_start, channel_id, revenue, cogs, units_sold,
       {_q.money_pct("revenue", "month_revenue", 2)} AS revenue_share_pct
FROM w
"""

MONTHLY_REVENUE_BY_REGION_SQL = f"""
WITH {_q.STAGED_ORDERS}, {_q.LINES},
t AS (
    SELECT l.month_start, g.region, {_SUMS}, CAST(sum(l.quantity) AS BIGINT) AS units_sold
    FROM lines l LEFT JOIN geo g ON g.geo_id = l.geo_id
    GROUP BY l.month_start, g.region
)
SELECT month_start, region, revenue, cogs, {_MARGIN} AS gross_margin_pct, units_sold FROM t
"""

REVENUE_GROWTH_CALENDAR_TRUE_SQL = f"""
WITH {_q.STAGED_ORDERS}, {_q.LINES}, {_q.CAL_MONTHS},
t AS (SELECT month_start, sum(revenue) AS revenue FROM lines GROUP BY 1),
f AS (
    SELECT months.month_start, CAST(coalesce(t.revenue, 0) AS DECIMAL(18,2)) AS revenue
    FROM months LEFT JOIN t USING (month_start)
),
g AS (
    SELECT *, lag(revenue, 1) OVER (ORDER BY month_start) AS r1, lag(revenue, 12) OVER (ORDER BY month_start) AS r12
    FROM f
)
SELECT month_start, revenue,
       {_q.money_pct("revenue - r1", "r1", 1)} AS revenue_mom_pct,
       {_q.money_pct("revenue - r12", "r12", 1)} AS revenue_yoy_pct
FROM g ORDER BY month_start
"""

REVENUE_GROWTH_BY_CHANNEL_SQL = f"""
WITH {_q.STAGED_ORDERS}, {_q.LINES},
t AS (SELECT channel_id, month_start, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue FROM lines GROUP BY 1, 2),
g AS (
    SELECT *, lag(revenue, 1) OVER (PARTITION BY channel_id ORDER BY month_start) AS r1,
              lag(revenue, 12) OVER (PARTITION BY channel_id ORDER BY month_start) AS r12
    FROM t
)
SELECT channel_id, month_start, revenue,
       {_q.money_pct("revenue - r1", "r1", 1)} AS revenue_mom_pct,
       {_q.money_pct("revenue - r12", "r12", 1)} AS revenue_yoy_pct
FROM g
"""

QUARTERLY_REVENUE_SUMMARY_SQL = f"""
WITH {_q.STAGED_ORDERS}, {_q.LINES},
t AS (
    SELECT 'FY' || CAST(year(order_date) AS VARCHAR) || '-Q' || CAST(quarter(order_date) AS VARCHAR) AS fiscal_period,
           year(order_date) * 4 + quarter(order_date) - 1 AS qi,
           {_SUMS}, CAST(sum(quantity) AS BIGINT) AS units_sold
    FROM lines GROUP BY 1, 2
),
p AS (SELECT a.*, b.revenue AS prev FROM t a LEFT JOIN t b ON b.qi = a.qi - 1)
SELECT fiscal_period, revenue, cogs, CAST(revenue - cogs AS DECIMAL(18,2)) AS gross_profit,
       {_MARGIN} AS gross_margin_pct, units_sold,
       {_q.money_pct("revenue - prev", "prev", 1)} AS revenue_qoq_pct
FROM p ORDER BY fiscal_period
"""

DISCOUNT_DEPTH_BY_MONTH_SQL = f"""
WITH {_q.STAGED_ORDERS}, {_q.LINES},
t AS (
    SELECT month_start, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
           CAST(sum(quantity * discount_amount) AS DECIMAL(18,2)) AS discount_given,
           count(*) FILTER (WHERE discount_amount > 0) AS discounted_lines
    FROM lines GROUP BY 1
)
SELECT month_start, revenue, discount_given, CAST(revenue + discount_given AS DECIMAL(18,2)) AS gross_list,
       {_q.money_pct("discount_given", "revenue + discount_given", 2)} AS discount_pct,
       CAST(discounted_lines AS BIGINT) AS discounted_lines
FROM t
"""

COGS_VARIANCE_VS_STANDARD_SQL = f"""
WITH {_q.STAGED_ORDERS}, {_q.LINES},
t AS (
    SELECT l.month_start, l.product_id, CAST(sum(l.quantity) AS BIGINT) AS units_sold,
           CAST(sum(l.cogs) AS DECIMAL(18,2)) AS line_cogs,
           CAST(sum(l.quantity * p.unit_cost) AS DECIMAL(18,2)) AS standard_cogs
    FROM lines l JOIN products p ON p.product_id = l.product_id
    GROUP BY 1, 2
)
SELECT month_start, product_id, units_sold, line_cogs, standard_cogs,
       CAST(line_cogs - standard_cogs AS DECIMAL(18,2)) AS variance
FROM t
"""
