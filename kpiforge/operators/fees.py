"""Membership fees and what customers are worth.

A member pays the plan price for 30 days at a time, from the first signup until the cancel after it.
Members with the same start, stop and price are counted together before their paid periods are laid
out, so that the work per period depends on the calendar and not on the number of members.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.calendar import CALENDAR_END, CALENDAR_START, month_start
from kpiforge.functions.money import MONEY, line_amount
from kpiforge.operators.membership import ASSUMED_CHURN_BANDS, MARKETPLACE_ACCOUNT, churn_curve_fit, member_spans
from kpiforge.operators.periods import month_grid
from kpiforge.operators.quality import customers_from_orders

PERIOD_DAYS = 30


def member_plans(events: DataFrame) -> DataFrame:
    """Per member ``start``, ``stop`` and ``price``, the largest plan price among the signups at the start."""
    cheapest_last = F.struct("event_date", (-F.col("plan_price")).alias("minus_price"))
    prices = events.filter("event_type = 'signup'").groupBy("customer_id").agg(F.min(cheapest_last).alias("first"))
    price = (-F.col("first.minus_price")).cast(MONEY).alias("price")
    return member_spans(events).join(prices.select("customer_id", price), "customer_id")


def paid_periods(plans: DataFrame, by: Sequence[str] = (), end: dt.date = CALENDAR_END) -> DataFrame:
    """First days of paid periods up to ``end`` with the number of ``members`` and their ``price``, per ``by`` group."""
    alike = plans.groupBy(*by, "start", "stop", "price").agg(F.count(F.lit(1)).alias("members"))
    # A period begins before the stop; on the day of the stop none does.
    last = F.least(F.lit(end), F.date_sub("stop", 1))
    days = F.sequence(F.col("start"), last, F.expr(f"interval {PERIOD_DAYS} day"))
    return alike.filter(last >= F.col("start")).select(*by, F.explode(days).alias("begins"), "price", "members")


def membership_revenue_recognition(
    events: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Fees billed and recognised per calendar month, and the deferred balance at its end.

    A period is billed on its first day and recognised in equal parts on each of its days, also after a
    cancel. Sums are kept as price times days and divided once, so every figure is rounded once.
    """
    periods = paid_periods(member_plans(events.filter(F.col("event_date").between(F.lit(start), F.lit(end)))), end=end)
    ends = F.date_add("begins", PERIOD_DAYS - 1)
    months = F.sequence(month_start("begins"), month_start(ends), F.expr("interval 1 month"))
    fee = F.col("price") * F.col("members").cast("decimal(18,0)")
    covered = F.datediff(F.least(ends, F.last_day("month_start")), F.greatest("begins", "month_start")) + 1
    parts = periods.withColumn("month_start", F.explode(months)).select(
        "month_start",
        F.when(F.col("month_start") == month_start("begins"), fee).otherwise(0).cast("decimal(36,2)").alias("billed"),
        (fee * covered.cast("decimal(2,0)")).cast("decimal(36,2)").alias("fee_days"),
    )
    none = F.lit(0).cast("decimal(36,2)")
    grid = month_grid(events.sparkSession.range(1).select(), start, end)
    monthly = grid.join(parts.groupBy("month_start").agg(
        F.sum("billed").alias("billed"), F.sum("fee_days").alias("fee_days")), "month_start", "left")
    monthly = monthly.select("month_start", *[
        F.coalesce(c, none).cast("decimal(28,2)").alias(c) for c in ("billed", "fee_days")])
    # One row per calendar month.
    so_far = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unearned = F.sum(F.col("billed") * PERIOD_DAYS - F.col("fee_days")).over(so_far)
    return monthly.select(
        "month_start",
        F.col("billed").cast(MONEY).alias("billed"),
        F.round(F.col("fee_days") / PERIOD_DAYS, 2).cast(MONEY).alias("recognised"),
        F.round(unearned / PERIOD_DAYS, 2).cast(MONEY).alias("deferred"),
    ).orderBy("month_start")


def customer_lifetime_value(
    staged_orders: DataFrame, events: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
    exclude: tuple[int, ...] = (MARKETPLACE_ACCOUNT,),
) -> DataFrame:
    """Gross profit and membership fees so far, per acquisition channel, month of first order and month.

    ``exclude`` names accounts that stand for many buyers. A group's figures add up everything its buyers
    brought until the end of the month, fees from before their first order included.
    """
    group = ["cohort_month", "acquisition_channel_id"]
    buyers = customers_from_orders(staged_orders.filter(~F.col("customer_id").isin(*exclude))).filter(
        F.col("signup_date").between(F.lit(start), F.lit(end))
    ).select("customer_id", month_start("signup_date").alias("cohort_month"), "acquisition_channel_id")
    sizes = buyers.groupBy(*group).agg(F.count(F.lit(1)).alias("buyers"))

    # Lines and members are joined to their buyers after they are summed per customer.
    profit = (line_amount("quantity", "unit_price") - line_amount("quantity", "unit_cost")).cast(MONEY)
    hardware = (
        staged_orders.filter(F.col("order_date") <= F.lit(end))
        .groupBy("customer_id", month_start("order_date").alias("month_start")).agg(F.sum(profit).alias("profit"))
        .join(buyers, "customer_id")
    )
    known = events.filter(F.col("event_date").between(F.lit(start), F.lit(end)))
    periods = paid_periods(member_plans(known).join(buyers, "customer_id"), group, end)
    zero = F.lit(0).cast(MONEY)
    no_buyers = F.lit(0).cast("bigint").alias("buyers")
    months = month_grid(sizes, start, end).filter("month_start >= cohort_month")
    parts = (
        months.select(*group, "month_start", "buyers", zero.alias("profit"), zero.alias("fees"))
        .unionByName(hardware.select(*group, "month_start", no_buyers, "profit", zero.alias("fees")))
        .unionByName(periods.select(
            *group, month_start("begins").alias("month_start"), no_buyers, zero.alias("profit"),
            (F.col("price") * F.col("members").cast("decimal(18,0)")).alias("fees")))
    )
    monthly = parts.groupBy(*group, "month_start").agg(
        F.max("buyers").alias("buyers"), F.sum("profit").alias("profit"), F.sum("fees").alias("fees"))
    so_far = Window.partitionBy(*group).orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = monthly.select(
        *group, "month_start", "buyers",
        F.sum("profit").over(so_far).cast(MONEY).alias("hardware_profit"),
        F.sum("fees").over(so_far).cast(MONEY).alias("membership_fees"),
    )
    value = (F.col("hardware_profit") + F.col("membership_fees")) / F.col("buyers").cast("decimal(12,0)")
    # Months before the first order only feed the sums.
    return totals.filter("month_start >= cohort_month").withColumn("value_per_buyer", F.round(value, 2).cast(MONEY))


def membership_runoff_forecast(
    spark: SparkSession, events: DataFrame, hazard: DataFrame, plan_price: float = 5.99, periods: int = 12,
    as_of: dt.date = CALENDAR_END,
) -> DataFrame:
    """Members of today expected to remain, and their recurring revenue, after each coming 30-day period.

    ``hazard`` is the observed churn by tenure; a member's chance to cancel in a period is that of the
    period's tenure band, or the assumed one where nobody was at risk.
    """
    limits = {band: (low, assumed / 100) for band, low, _, assumed in ASSUMED_CHURN_BANDS}
    # One row per tenure band.
    bands = []
    for b in churn_curve_fit(spark, hazard).collect():
        low, assumed = limits[b.band]
        bands.append((low, b.cancels / b.at_risk if b.at_risk else assumed))

    def stays(tenure):
        chance = F.lit(None).cast("double")
        for low, cancels in sorted(bands):
            chance = F.when(tenure >= low, F.lit(1.0 - cancels)).otherwise(chance)
        return chance

    today = F.lit(as_of)
    members = member_spans(events).filter((F.col("start") <= today) & (F.col("stop").isNull() | (F.col("stop") > today)))
    tenure = (F.floor(F.datediff(today, F.col("start")) / PERIOD_DAYS) + 1).cast("int")
    alike = members.groupBy(tenure.alias("tenure")).agg(F.count(F.lit(1)).alias("members"))
    ahead = alike.withColumn("periods_ahead", F.explode(F.sequence(F.lit(1), F.lit(periods))))
    passed = F.sequence(F.col("tenure"), F.col("tenure") + F.col("periods_ahead") - 1)
    remaining = F.col("members") * F.aggregate(passed, F.lit(1.0), lambda share, t: share * stays(t))
    expected = ahead.groupBy("periods_ahead").agg(F.sum(remaining).alias("members_expected"))
    every = spark.range(1, periods + 1).select(F.col("id").cast("int").alias("periods_ahead"))
    filled = every.join(expected, "periods_ahead", "left").select(
        "periods_ahead", F.coalesce("members_expected", F.lit(0.0)).alias("members_expected"))
    return filled.withColumn("mrr_expected", F.col("members_expected") * plan_price).orderBy("periods_ahead")
