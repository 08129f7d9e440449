"""The three governed monthly marts and the headline dashboard row.

Each mart has its own set of months, on purpose: revenue and warranty have a
row for each month with sales in the calendar, subscriptions one for every
calendar month. Money is rounded per line before it is summed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions import sqltext as _q
from kpiforge.functions.calendar import CALENDAR_END, CALENDAR_START, fiscal_period, month_start
from kpiforge.functions.money import MONEY, pct
from kpiforge.operators.facts import order_lines_in_calendar
from kpiforge.operators.periods import (
    churn_rate,
    fill_months,
    money_sum,
    monthly_counts,
    monthly_rollup,
    period_growth,
    running_balance,
)


def revenue_measures() -> dict:
    """Revenue, COGS and units: sums of per-line cent-rounded money and of quantity."""
    return {
        "revenue": money_sum("revenue"),
        "cogs": money_sum("cogs"),
        "units_sold": F.sum(F.col("quantity").cast("bigint")),
    }


def monthly_lines(
    staged_orders: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Staged lines in the calendar with ``month_start``, ``revenue`` and ``cogs``."""
    return order_lines_in_calendar(staged_orders, start, end).withColumn("month_start", month_start("order_date"))


def lines_from_fact(fct_orders: DataFrame) -> DataFrame:
    """Lines of a stored order fact that carry a calendar key, with ``month_start``."""
    day = F.to_date(F.col("date_id").cast("string"), "yyyyMMdd")
    return fct_orders.filter(F.col("date_id").isNotNull()).withColumn("month_start", month_start(day))


def revenue_summary(lines: DataFrame) -> DataFrame:
    """Monthly revenue mart from lines carrying ``month_start``, ``revenue``, ``cogs``, ``quantity``.

    ``gross_margin_pct = round(100 * gross_profit / revenue, 2)`` (NULL on zero
    revenue); MoM and YoY compare with the row 1 and 12 rows earlier.
    """
    monthly = monthly_rollup(lines, revenue_measures())
    monthly = monthly.withColumns(
        {
            "fiscal_period": fiscal_period("month_start"),
            "gross_profit": (F.col("revenue") - F.col("cogs")).cast(MONEY),
        }
    ).withColumn("gross_margin_pct", pct(F.col("gross_profit"), F.col("revenue"), 2))
    monthly = period_growth(monthly, "revenue", 1, "revenue_mom_pct")
    monthly = period_growth(monthly, "revenue", 12, "revenue_yoy_pct")
    return monthly.select(
        "month_start",
        "fiscal_period",
        "revenue",
        "cogs",
        "gross_profit",
        "gross_margin_pct",
        "units_sold",
        "revenue_mom_pct",
        "revenue_yoy_pct",
    ).orderBy("month_start")


def mart_revenue_summary(
    staged_orders: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """The governed flagship mart from staged order lines."""
    return revenue_summary(monthly_lines(staged_orders, start, end))


def mart_subscription_metrics(
    spark: SparkSession,
    staged_events: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """Membership metrics for every calendar month.

    New and churned members count event types that are exactly ``signup`` and
    ``cancel``; MRR is the running sum of every event's ``mrr_delta``;
    ``arr = mrr * 12``; churn divides by the opening balance and may exceed 100.
    Events outside the calendar are ignored, so balances start at zero.
    """
    events = staged_events.filter(F.col("event_date").between(F.lit(start), F.lit(end))).withColumn(
        "month_start", month_start("event_date")
    )
    monthly = monthly_counts(
        events,
        "event_type",
        {"new_subscribers": "signup", "churned_subscribers": "cancel"},
        {"mrr_delta": F.sum("mrr_delta").cast(MONEY)},
    )
    filled = fill_months(
        monthly,
        start,
        end,
        {"new_subscribers": "bigint", "churned_subscribers": "bigint", "mrr_delta": "decimal(18,2)"},
    )
    balances = running_balance(
        filled,
        {
            "active_subscribers_eom": F.col("new_subscribers") - F.col("churned_subscribers"),
            "mrr": F.col("mrr_delta"),
        },
    )
    balances = balances.withColumns(
        {
            "mrr": F.col("mrr").cast(MONEY),
            "arr": (F.col("mrr").cast(MONEY) * F.lit(12)).cast(MONEY),
        }
    )
    rated = churn_rate(balances, "active_subscribers_eom", "churned_subscribers")
    return rated.select(
        "month_start",
        "new_subscribers",
        "churned_subscribers",
        "active_subscribers_bom",
        "active_subscribers_eom",
        "mrr",
        "arr",
        "churn_rate_pct",
    ).orderBy("month_start")


def warranty_rate(lines: DataFrame, claims: DataFrame) -> DataFrame:
    """Warranty claims filed in a month over units sold that month.

    Months are those of ``lines``; claims filed in any other month drop out.
    Orphan claims count, and so does every claim of an order claimed twice.
    """
    units = monthly_rollup(lines, {"units_sold": F.sum(F.col("quantity").cast("bigint"))})
    filed = monthly_counts(
        claims.withColumn("month_start", month_start("claim_date")),
        "claim_type",
        {"warranty_claims": "warranty", "return_claims": "return"},
    )
    joined = units.join(filed, "month_start", "left")
    return joined.select(
        "month_start",
        "units_sold",
        F.coalesce("warranty_claims", F.lit(0).cast("bigint")).alias("warranty_claims"),
        F.coalesce("return_claims", F.lit(0).cast("bigint")).alias("return_claims"),
    ).withColumn("warranty_rate_pct", pct(F.col("warranty_claims"), F.col("units_sold"), 2)).orderBy("month_start")


def mart_warranty_rate(
    staged_orders: DataFrame, claims: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """The warranty mart from staged order lines and claims."""
    return warranty_rate(monthly_lines(staged_orders, start, end), claims)


def headline_kpis(
    revenue_mart: DataFrame, subscription_mart: DataFrame, as_of: dt.date | None = None
) -> DataFrame:
    """One row of dashboard counters as of a month: by default the latest month with sales.

    With ``as_of``, the month is the latest month with sales on or before it.
    Revenue and margin to date sum the revenue mart up to that month; ARR,
    active members and churn are the subscription mart's values in it.
    """
    if as_of is not None:
        revenue_mart = revenue_mart.filter(F.col("month_start") <= F.trunc(F.lit(as_of), "month"))
    totals = revenue_mart.agg(
        F.max("month_start").alias("as_of_month"),
        F.sum("revenue").cast(MONEY).alias("revenue_to_date"),
        F.sum("cogs").cast(MONEY).alias("cogs_to_date"),
    ).withColumn(
        "gross_margin_pct_to_date",
        pct(F.col("revenue_to_date") - F.col("cogs_to_date"), F.col("revenue_to_date"), 2),
    )
    subs = subscription_mart.select(
        F.col("month_start").alias("as_of_month"),
        "arr",
        F.col("active_subscribers_eom").alias("active_members"),
        "churn_rate_pct",
    )
    return totals.join(subs, "as_of_month", "left").select(
        "as_of_month",
        "revenue_to_date",
        "cogs_to_date",
        "gross_margin_pct_to_date",
        "arr",
        "active_members",
        "churn_rate_pct",
    )


# Plain-SQL restatements of the marts over the raw tables.

REVENUE_SUMMARY_MART_SQL = f"""
WITH {_q.STAGED_ORDERS}, {_q.LINES},
m AS (
    SELECT month_start,
           CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
           CAST(sum(cogs) AS DECIMAL(18,2)) AS cogs,
           CAST(sum(quantity) AS BIGINT) AS units_sold
    FROM lines GROUP BY month_start
),
g AS (
    SELECT *, lag(revenue, 1) OVER (ORDER BY month_start) AS r1,
              lag(revenue, 12) OVER (ORDER BY month_start) AS r12
    FROM m
)
SELECT month_start,
       'FY' || CAST(year(month_start) AS VARCHAR) || '-Q' || CAST(quarter(month_start) AS VARCHAR) AS fiscal_period,
       revenue, cogs, CAST(revenue - cogs AS DECIMAL(18,2)) AS gross_profit,
       {_q.money_pct('revenue - cogs', 'revenue', 2)} AS gross_margin_pct,
       units_sold,
       {_q.money_pct('revenue - r1', 'r1', 1)} AS revenue_mom_pct,
       {_q.money_pct('revenue - r12', 'r12', 1)} AS revenue_yoy_pct
FROM g ORDER BY month_start
"""

SUBSCRIPTION_METRICS_MART_SQL = f"""
WITH {_q.STAGED_EVENTS}, {_q.CAL_MONTHS},
m AS (
    SELECT CAST(date_trunc('month', event_date) AS DATE) AS month_start,
           count(*) FILTER (WHERE event_type = 'signup') AS n_new,
           count(*) FILTER (WHERE event_type = 'cancel') AS n_churn,
           sum(mrr_delta) AS delta
    FROM events WHERE event_date BETWEEN {_q.CAL_START} AND {_q.CAL_END}
    GROUP BY 1
),
f AS (
    SELECT months.month_start, coalesce(n_new, 0) AS n_new, coalesce(n_churn, 0) AS n_churn,
           coalesce(delta, 0) AS delta
    FROM months LEFT JOIN m USING (month_start)
),
b AS (
    SELECT *, sum(n_new - n_churn) OVER (ORDER BY month_start ROWS UNBOUNDED PRECEDING) AS eom,
              sum(delta) OVER (ORDER BY month_start ROWS UNBOUNDED PRECEDING) AS run_mrr
    FROM f
),
c AS (SELECT *, coalesce(lag(eom) OVER (ORDER BY month_start), 0) AS bom FROM b)
SELECT month_start,
       CAST(n_new AS BIGINT) AS new_subscribers,
       CAST(n_churn AS BIGINT) AS churned_subscribers,
       CAST(bom AS BIGINT) AS active_subscribers_bom,
       CAST(eom AS BIGINT) AS active_subscribers_eom,
       CAST(run_mrr AS DECIMAL(18,2)) AS mrr,
       CAST(run_mrr * 12 AS DECIMAL(18,2)) AS arr,
       {_q.pct('n_churn', 'bom', 2)} AS churn_rate_pct
FROM c ORDER BY month_start
"""

WARRANTY_RATE_MART_SQL = f"""
WITH {_q.STAGED_ORDERS}, {_q.LINES},
u AS (SELECT month_start, CAST(sum(quantity) AS BIGINT) AS units_sold FROM lines GROUP BY 1),
c AS (
    SELECT CAST(date_trunc('month', claim_date) AS DATE) AS month_start,
           count(*) FILTER (WHERE claim_type = 'warranty') AS w,
           count(*) FILTER (WHERE claim_type = 'return') AS r
    FROM claims GROUP BY 1
)
SELECT u.month_start, units_sold,
       CAST(coalesce(w, 0) AS BIGINT) AS warranty_claims,
       CAST(coalesce(r, 0) AS BIGINT) AS return_claims,
       {_q.pct('coalesce(w, 0)', 'units_sold', 2)} AS warranty_rate_pct
FROM u LEFT JOIN c USING (month_start) ORDER BY 1
"""

HEADLINE_KPIS_SQL = f"""
WITH rev AS ({REVENUE_SUMMARY_MART_SQL}),
subs AS ({SUBSCRIPTION_METRICS_MART_SQL}),
t AS (
    SELECT max(month_start) AS as_of_month,
           CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue_to_date,
           CAST(sum(cogs) AS DECIMAL(18,2)) AS cogs_to_date
    FROM rev
)
SELECT t.as_of_month, revenue_to_date, cogs_to_date,
       {_q.money_pct('revenue_to_date - cogs_to_date', 'revenue_to_date', 2)} AS gross_margin_pct_to_date,
       subs.arr, subs.active_subscribers_eom AS active_members, subs.churn_rate_pct
FROM t LEFT JOIN subs ON subs.month_start = t.as_of_month
"""
