"""Claims analytics beside the governed warranty mart.

Claims are matched to orders by ``order_id`` only through a distinct
``(order_id, ...)`` projection of the order lines, so one order line never
multiplies a claim and one hot order cannot fan a join out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions import sqltext as _q
from kpiforge.functions.calendar import CALENDAR_END, CALENDAR_START, month_start
from kpiforge.functions.money import MONEY, pct
from kpiforge.operators.marts import REVENUE_SUMMARY_MART_SQL
from kpiforge.operators.periods import money_sum


def cohort_warranty_rate(lines: DataFrame, claims: DataFrame, as_of: dt.date = CALENDAR_END,
                         window_days: int = 45) -> DataFrame:
    """Warranty claims credited to the month their order was sold, per unit of that cohort.

    A claim is credited once to the month of each distinct order date among
    the lines of its order; orphan claims belong to no cohort. A cohort's
    window is open while its last day plus ``window_days`` is after ``as_of``.
    """
    cohorts = lines.groupBy("month_start").agg(F.sum(F.col("quantity").cast("bigint")).alias("units_sold"))
    sold = lines.select("order_id", "order_date").distinct()
    warranty = claims.filter(F.col("claim_type") == "warranty").select("order_id")
    credited = (
        warranty.join(sold, "order_id")
        .groupBy(month_start("order_date").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("warranty_claims"))
    )
    out = cohorts.join(credited, "month_start", "left").withColumn(
        "warranty_claims", F.coalesce("warranty_claims", F.lit(0).cast("bigint"))
    )
    return out.select(
        "month_start",
        "units_sold",
        "warranty_claims",
        pct(F.col("warranty_claims"), F.col("units_sold"), 2).alias("warranty_rate_pct"),
        (F.date_add(F.last_day("month_start"), window_days) > F.lit(as_of)).alias("window_open"),
    )


def warranty_rate_by_product(lines: DataFrame, claims: DataFrame, products: DataFrame) -> DataFrame:
    """Whole-period warranty and return claims per product against its units sold."""
    units = lines.groupBy("product_id").agg(F.sum(F.col("quantity").cast("bigint")).alias("units_sold"))
    sold = lines.select("order_id", "product_id").distinct()
    per_product = (
        claims.select("order_id", "claim_type")
        .join(sold, "order_id")
        .groupBy("product_id")
        .agg(
            F.count_if(F.col("claim_type") == "warranty").alias("warranty_claims"),
            F.count_if(F.col("claim_type") == "return").alias("return_claims"),
        )
    )
    out = units.join(per_product, "product_id", "left").join(
        products.select("product_id", "ring_model"), "product_id", "left"
    )
    zero = F.lit(0).cast("bigint")
    out = out.withColumns(
        {
            "warranty_claims": F.coalesce("warranty_claims", zero),
            "return_claims": F.coalesce("return_claims", zero),
        }
    )
    return out.select(
        "product_id",
        "ring_model",
        "units_sold",
        "warranty_claims",
        "return_claims",
        pct(F.col("warranty_claims"), F.col("units_sold"), 2).alias("warranty_rate_pct"),
    )


def warranty_reserve(
    staged_orders: DataFrame, claims: DataFrame, start: dt.date = CALENDAR_START, as_of: dt.date = CALENDAR_END,
    window_days: int = 45,
) -> DataFrame:
    """Warranty cost still to come per product, on units sold less than ``window_days`` ago.

    Units sold earlier show what a unit costs on each day after its sale; an open unit is expected to
    cost what they did from its present age on.
    """
    dated = staged_orders.filter(F.col("order_date").between(F.lit(start), F.lit(as_of)))
    age = F.datediff(F.lit(as_of), F.col("order_date"))
    units = F.col("quantity").cast("bigint")
    is_open = age < window_days
    sold = dated.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(is_open, units)), F.lit(0)).alias("open_units"),
        F.sum(F.when(~is_open, units)).alias("closed_units"),
        F.count_if(is_open).alias("open_lines"),
    )
    lag = F.datediff("claim_date", "order_date")
    filed = claims.filter((F.col("claim_type") == "warranty") & (F.col("claim_date") <= F.lit(as_of)))
    costs = (
        filed.join(dated.filter(~is_open).select("order_id", "product_id", "order_date").distinct(), "order_id")
        .filter(lag.between(0, window_days))
        .groupBy("product_id", lag.alias("day")).agg(F.sum("cost_to_company").cast("double").alias("cost"))
    )
    open_now = dated.filter(is_open).groupBy("product_id", age.alias("day")).agg(F.sum(units).alias("units"))
    days = costs.select("product_id", "day", "cost", F.lit(0).cast("bigint").alias("units")).unionByName(
        open_now.select("product_id", "day", F.lit(0.0).alias("cost"), "units"))
    days = days.groupBy("product_id", "day").agg(F.sum("cost").alias("cost"), F.sum("units").alias("units"))
    # A product has one row per day of the claim window.
    later = Window.partitionBy("product_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = days.select("product_id", (F.col("units") * F.coalesce(F.sum("cost").over(later), F.lit(0.0))).alias("ahead"))
    expected = ahead.groupBy("product_id").agg(F.sum("ahead").alias("ahead"))
    reserve = F.when(F.col("open_lines") == 0, 0.0).otherwise(F.try_divide("ahead", F.col("closed_units").cast("double")))
    return sold.join(expected, "product_id", "left").select("product_id", "open_units", reserve.alias("reserve"))


def claims_cost_summary(claims: DataFrame) -> DataFrame:
    """Claims and their cost per month, claim type and resolution, text as stored."""
    return claims.groupBy(month_start("claim_date").alias("month_start"), "claim_type", "resolution").agg(
        F.count(F.lit(1)).alias("claims"), money_sum("cost_to_company").alias("cost")
    )


def net_revenue_after_refunds(revenue_mart: DataFrame, claims: DataFrame) -> DataFrame:
    """Mart revenue minus refunded returns filed in the same month.

    Refunds filed in a month without a mart row are dropped; warranty costs
    are not subtracted. The governed revenue itself is left untouched.
    """
    refunds = (
        claims.filter((F.col("claim_type") == "return") & (F.col("resolution") == "refunded"))
        .groupBy(month_start("claim_date").alias("month_start"))
        .agg(money_sum("cost_to_company").alias("refunds"))
    )
    out = revenue_mart.select("month_start", "revenue").join(refunds, "month_start", "left")
    out = out.withColumn("refunds", F.coalesce("refunds", F.lit(0).cast(MONEY)))
    return out.select(
        "month_start", "revenue", "refunds", (F.col("revenue") - F.col("refunds")).cast(MONEY).alias("net_revenue")
    ).orderBy("month_start")


# Plain-SQL restatements of the claims analytics over the raw tables.
COHORT_WARRANTY_RATE_SQL = f"""
WITH {_q.STAGED_ORDERS}, {_q.LINES},
u AS (SELECT month_start, CAST(sum(quantity) AS BIGINT) AS units_sold FROM lines GROUP BY 1),
sold AS (SELECT DISTINCT order_id, order_date FROM lines),
cr AS (
    SELECT CAST(date_trunc('month', s.order_date) AS DATE) AS month_start, count(*) AS n
    FROM claims c JOIN sold s ON s.order_id = c.order_id
    WHERE c.claim_type = 'warranty' GROUP BY 1
)
SELECT u.month_start, units_sold, CAST(coalesce(n, 0) AS BIGINT) AS warranty_claims,
       {_q.pct('coalesce(n, 0)', 'units_sold', 2)} AS warranty_rate_pct,
       last_day(u.month_start) + 45 > DATE '2025-12-31' AS window_open
FROM u LEFT JOIN cr USING (month_start)
"""

WARRANTY_RATE_BY_PRODUCT_SQL = f"""
WITH {_q.STAGED_ORDERS}, {_q.LINES},
u AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units_sold FROM lines GROUP BY 1),
sold AS (SELECT DISTINCT order_id, product_id FROM lines),
c AS (
    SELECT s.product_id, count(*) FILTER (WHERE claim_type = 'warranty') AS w,
           count(*) FILTER (WHERE claim_type = 'return') AS r
    FROM claims c JOIN sold s ON s.order_id = c.order_id GROUP BY 1
)
SELECT u.product_id, p.ring_model, units_sold, CAST(coalesce(w, 0) AS BIGINT) AS warranty_claims,
       CAST(coalesce(r, 0) AS BIGINT) AS return_claims,
       {_q.pct('coalesce(w, 0)', 'units_sold', 2)} AS warranty_rate_pct
FROM u LEFT JOIN c ON c.product_id = u.product_id LEFT JOIN products p ON p.product_id = u.product_id
"""

CLAIMS_COST_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', claim_date) AS DATE) AS month_start, claim_type, resolution,
       CAST(count(*) AS BIGINT) AS claims, CAST(sum(cost_to_company) AS DECIMAL(18,2)) AS cost
FROM claims GROUP BY 1, 2, 3
"""

NET_REVENUE_AFTER_REFUNDS_SQL = f"""
WITH rev AS ({REVENUE_SUMMARY_MART_SQL}),
rf AS (
    SELECT CAST(date_trunc('month', claim_date) AS DATE) AS month_start, sum(cost_to_company) AS refunds
    FROM claims WHERE claim_type = 'return' AND resolution = 'refunded' GROUP BY 1
)
SELECT rev.month_start, rev.revenue, CAST(coalesce(refunds, 0) AS DECIMAL(18,2)) AS refunds,
       CAST(rev.revenue - coalesce(refunds, 0) AS DECIMAL(18,2)) AS net_revenue
FROM rev LEFT JOIN rf USING (month_start) ORDER BY 1
"""


def warranty_claim_lag(lines: DataFrame, claims: DataFrame) -> DataFrame:
    """Days from sale to claim, counted per claim type and lag.

    The sale day of an order is the earliest order date among its staged
    lines, reduced to one row per order before the join; claims whose order
    has no staged line are left out. Shows whether claims fall inside the
    window the cohort warranty rate assumes.
    """
    sold = lines.groupBy("order_id").agg(F.min("order_date").alias("_sold_on"))
    lagged = claims.join(sold, "order_id").select(
        "claim_type", F.datediff("claim_date", "_sold_on").cast("int").alias("lag_days")
    )
    return lagged.groupBy("claim_type", "lag_days").agg(F.count(F.lit(1)).alias("claims"))


WARRANTY_CLAIM_LAG_SQL = f"""
WITH {_q.STAGED_ORDERS},
sold AS (SELECT order_id, min(order_date) AS sold_on FROM staged GROUP BY 1)
SELECT c.claim_type, CAST(date_diff('day', s.sold_on, c.claim_date) AS INTEGER) AS lag_days,
       CAST(count(*) AS BIGINT) AS claims
FROM claims c JOIN sold s ON s.order_id = c.order_id
GROUP BY 1, 2
"""
