"""One function per report, each taking ``(spark, folder)``.

``folder`` holds the raw sources as parquet tables named after them
(``order_lines.parquet``, ``customer_extracts.parquet`` and so on), or the staging
tables that :func:`raw_sources_load` wrote to its target. These are read as they are, so
the lines and ledger entries are rid of their repeats once and not by each report. Reports on
repeats and landing times need the raw sources. Every job reads whole tables, stages them and returns a lazy DataFrame; jobs that must
store something write under the session's shared ``spark.checkpoint.dir``.
Jobs with a ``target`` folder keep their history, progress or results there and
continue from them the next time; without it they start in a new folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.calendar import wall_clock
from kpiforge.functions import sqltext as _q
from kpiforge.functions.money import MONEY
from kpiforge.operators import controls as ctl
from kpiforge.operators import history as hist
from kpiforge.operators import marts, scd2
from kpiforge.operators.facts import ORDERS_FACT_SQL, fct_orders, fct_returns_warranty, fct_subscription_events
from kpiforge.operators.staging import (
    stage_claims,
    stage_customers,
    stage_geo,
    stage_orders,
    stage_subscription_events,
)
from kpiforge.sources.schemas import CONTROL_REPORTS, ORDER_BUSINESS_COLUMNS
from kpiforge.sources.tables import conform, current_folder, new_work_dir, read_source, read_table

# The billing plan's monthly price, used by the MRR tie-out.
PLAN_PRICE = "5.99"


def _is_staged(spark: SparkSession, folder: str, name: str) -> bool:
    return current_folder(spark, f"{folder}/{name}") is not None


def _src(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, f"{folder}/{name}") if _is_staged(spark, folder, name) else read_source(spark, folder, name)


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    lines = _src(spark, folder, "order_lines")
    return lines if _is_staged(spark, folder, "order_lines") else stage_orders(lines)


def _orders_by_customer_and_day(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Staged orders for reports per customer and day, and the number of tasks for them.

    Of a large table, a customer's lines of a day are brought together before repeats are removed. No task
    then holds more than its share of the lines, and they needn't be moved again for sums and joins by day.
    """
    lines = _src(spark, folder, "order_lines")
    tasks = max(scd2.tasks_for(lines), scd2.tasks_for(_src(spark, folder, "customer_extracts")))
    if tasks == 1:
        return _orders(spark, folder), tasks
    together = scd2.gathered(lines.select(*ORDER_BUSINESS_COLUMNS), "customer_id", "order_date", tasks=tasks)
    return together if _is_staged(spark, folder, "order_lines") else stage_orders(together), tasks


def _events(spark: SparkSession, folder: str) -> DataFrame:
    entries = _src(spark, folder, "subscription_events")
    return entries if _is_staged(spark, folder, "subscription_events") else stage_subscription_events(entries)


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return hist.history_from_extracts(_src(spark, folder, "customer_extracts"))


def _stored(spark: SparkSession, df: DataFrame, purpose: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back."""
    path = new_work_dir(spark, purpose)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.parquet(path)


# --- staging -----------------------------------------------------------------


def staged_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with whole-row repeats removed on the ten business columns."""
    return _orders(spark, folder)


def staged_subscription_events(spark: SparkSession, folder: str) -> DataFrame:
    """Billing ledger with whole-row repeats removed on the six business columns."""
    return _events(spark, folder)


def staged_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Current customer list from each customer's latest extract."""
    return stage_customers(_src(spark, folder, "customer_extracts"))


def staged_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Geography lookup with empty state text turned into NULL."""
    return stage_geo(_src(spark, folder, "geo"))


# --- history -----------------------------------------------------------------


def customer_history_replay(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Type-2 history replayed extract by extract, each version stored before the next."""
    store = target or new_work_dir(spark, "customer_history")
    return hist.replay_extracts(spark, _src(spark, folder, "customer_extracts"), store)


def customer_history_merge_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the newest extract into the stored history of all earlier extracts."""
    extracts = _src(spark, folder, "customer_extracts")
    latest = extracts.agg(F.max("extracted_at")).first()[0]
    store = hist.HistoryStore(spark, new_work_dir(spark, "customer_history"))
    if latest is not None:
        store.make_current(store.apply(extracts.filter(F.col("extracted_at") < wall_clock(latest))))
        store.make_current(store.merge(extracts.filter(F.col("extracted_at") == wall_clock(latest))))
    return store.current()


def customer_history_late_extract(
    spark: SparkSession, folder: str, late: dt.datetime = dt.datetime(2025, 7, 1, 2)
) -> DataFrame:
    """Versions that change when the extract stamped ``late`` arrives after all others.

    The history of the other extracts is stored first; the late one then repairs it from its place on.
    """
    extracts = _src(spark, folder, "customer_extracts")
    store = hist.HistoryStore(spark, new_work_dir(spark, "customer_history"))
    store.make_current(store.apply(extracts.filter(F.col("extracted_at") != wall_clock(late))))
    before = store.current()
    store.make_current(store.apply(extracts))
    return hist.history_changes(before, store.current())


def history_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Invariant violations of the replayed customer history; none when it is sound."""
    return hist.history_violations(customer_history_replay(spark, folder))


def customers_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Customers as the history knew them at 2025-06-30 23:59:59."""
    return hist.customers_as_of(_history(spark, folder), dt.datetime(2025, 6, 30, 23, 59, 59))


def customer_changes_by_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract: distinct rows, new, changed and unchanged customers."""
    return hist.changes_by_extract(_src(spark, folder, "customer_extracts"))


# --- facts -------------------------------------------------------------------


def orders_fact_build(spark: SparkSession, folder: str) -> DataFrame:
    """Order fact: one row per staged line, stored as a table."""
    raw = _src(spark, folder, "order_lines")
    fact = fct_orders(_orders(spark, folder), _history(spark, folder), probe=raw)
    return _stored(spark, fact, "fct_orders")


def subscription_events_fact_build(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription fact, stored as a table."""
    raw = _src(spark, folder, "subscription_events")
    fact = fct_subscription_events(_events(spark, folder), _history(spark, folder), probe=raw)
    return _stored(spark, fact, "fct_subscription_events")


def claims_fact_build(spark: SparkSession, folder: str) -> DataFrame:
    """Returns and warranty fact, stored as a table."""
    fact = fct_returns_warranty(stage_claims(_src(spark, folder, "claims")))
    return _stored(spark, fact, "fct_returns_warranty")


# --- marts -------------------------------------------------------------------


def revenue_summary_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, margin, units and growth: the flagship mart."""
    return _stored(spark, marts.mart_revenue_summary(_orders(spark, folder)), "mart_revenue_summary").orderBy(
        "month_start"
    )


def subscription_metrics_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly membership flows, balances, MRR, ARR and churn for all 24 months."""
    mart = marts.mart_subscription_metrics(spark, _events(spark, folder))
    return _stored(spark, mart, "mart_subscription_metrics").orderBy("month_start")


def warranty_rate_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly warranty claims over units sold."""
    mart = marts.mart_warranty_rate(_orders(spark, folder), stage_claims(_src(spark, folder, "claims")))
    return _stored(spark, mart, "mart_warranty_rate").orderBy("month_start")


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """One row of dashboard counters as of the latest month with sales."""
    return marts.headline_kpis(
        marts.mart_revenue_summary(_orders(spark, folder)),
        marts.mart_subscription_metrics(spark, _events(spark, folder)),
    )


# --- controls ----------------------------------------------------------------


def orders_unique_check(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids on more than one staged row, with their count."""
    return ctl.check_unique(_orders(spark, folder), "order_id")


def orders_customer_relationship_check(spark: SparkSession, folder: str) -> DataFrame:
    """Staged order lines whose customer no extract lists (warn)."""
    parents = _src(spark, folder, "customer_extracts").select("customer_id")
    return ctl.check_relationship(_orders(spark, folder), "customer_id", parents, "customer_id").select(
        "order_id", "customer_id", "order_date"
    )


def orders_geo_not_null_check(spark: SparkSession, folder: str) -> DataFrame:
    """Staged order lines without a shipping geography (warn)."""
    return ctl.check_not_null(_orders(spark, folder), "geo_id").select("order_id", "order_date", "channel_id")


def orders_positive_values_check(spark: SparkSession, folder: str) -> DataFrame:
    """Staged order lines with quantity or unit price at or below zero (warn)."""
    return ctl.check_predicate(_orders(spark, folder), ctl.positive_values_violation()).select(
        "order_id", "quantity", "unit_price"
    )


def claims_order_relationship_check(spark: SparkSession, folder: str) -> DataFrame:
    """Claims naming an order found on no order line (warn)."""
    parents = _src(spark, folder, "order_lines").select("order_id")
    claims = stage_claims(_src(spark, folder, "claims"))
    return ctl.check_relationship(claims, "order_id", parents, "order_id").select("claim_id", "order_id", "claim_type")


def event_type_accepted_values_check(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger event types other than exactly ``signup`` or ``cancel``, with counts."""
    return ctl.check_accepted_values(_events(spark, folder), "event_type", ["signup", "cancel"])


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stored mart revenue against stored fact revenue; one row when they differ by more than a cent."""
    mart = revenue_summary_mart(spark, folder)
    return ctl.reconcile_totals(mart, orders_fact_build(spark, folder), "revenue")


def mrr_tie_out(spark: SparkSession, folder: str) -> DataFrame:
    """Months whose MRR misses active members times the plan price by more than a cent."""
    mart = marts.mart_subscription_metrics(spark, _events(spark, folder))
    expected = (F.col("active_subscribers_eom").cast("decimal(20,0)") * F.lit(PLAN_PRICE).cast(MONEY)).cast(MONEY)
    return ctl.check_tie_out(mart, "mrr", expected, keep=["month_start"], expected_name="expected_mrr")


def subscriber_roll_forward_check(spark: SparkSession, folder: str) -> DataFrame:
    """Months whose member balance fails to roll forward."""
    from kpiforge.operators.membership import roll_forward_violations

    return roll_forward_violations(marts.mart_subscription_metrics(spark, _events(spark, folder)))


def controls_history(spark: SparkSession, folder: str) -> DataFrame:
    """Failures of every control in every stored report, with the change since the build before."""
    reports = spark.read.parquet(f"{folder}/control_reports.parquet")
    return ctl.controls_history(conform(reports, CONTROL_REPORTS, "control_reports"))


def control_failure_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of steady failures of every control, from the stored reports."""
    from kpiforge.operators.levels import control_failure_levels as levels

    reports = spark.read.parquet(f"{folder}/control_reports.parquet")
    return levels(conform(reports, CONTROL_REPORTS, "control_reports"))


# --- margin and revenue slices -----------------------------------------------


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return marts.monthly_lines(_orders(spark, folder))


def gross_margin_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Governed gross margin over the whole reporting period, one row."""
    from kpiforge.operators.margin import gross_margin_by

    return gross_margin_by(_lines(spark, folder))


def gross_margin_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Gross margin per shipping geography; untagged lines form the NULL group."""
    from kpiforge.operators.margin import gross_margin_by

    return gross_margin_by(
        _lines(spark, folder), ["geo_id"], stage_geo(_src(spark, folder, "geo")), ["country", "region"]
    )


def gross_margin_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Gross margin and units per sales channel."""
    from kpiforge.operators.margin import gross_margin_by

    return gross_margin_by(
        _lines(spark, folder), ["channel_id"], _src(spark, folder, "channels"), ["channel_name"], units=True
    )


def gross_margin_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Gross margin and units per product, from line cost, with catalogue labels."""
    from kpiforge.operators.margin import gross_margin_by

    return gross_margin_by(
        _lines(spark, folder), ["product_id"], _src(spark, folder, "products"), ["ring_model", "color"], units=True
    )


def monthly_revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, cost, units and revenue share per channel."""
    from kpiforge.operators.margin import monthly_revenue_by_channel as by_channel

    return by_channel(_lines(spark, folder))


def monthly_revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, margin and units per sales region of the shipping geography."""
    from kpiforge.operators.margin import monthly_revenue_by_region as by_region

    return by_region(_lines(spark, folder), _src(spark, folder, "geo"))


def revenue_growth_calendar_true(spark: SparkSession, folder: str) -> DataFrame:
    """MoM and YoY growth against true calendar months, empty months as zero."""
    from kpiforge.functions.calendar import CALENDAR_END, CALENDAR_START
    from kpiforge.operators.margin import revenue_growth_calendar_true as growth

    return growth(spark, _lines(spark, folder), CALENDAR_START, CALENDAR_END)


def revenue_growth_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Row-based MoM and YoY growth within each channel."""
    from kpiforge.operators.margin import revenue_growth_by_channel as growth

    return growth(_lines(spark, folder))


def quarterly_revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Fiscal-quarter revenue, cost, profit, margin, units and QoQ growth."""
    from kpiforge.operators.margin import quarterly_revenue_summary as quarterly

    return quarterly(_lines(spark, folder))


def discount_depth_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly discount given away and its share of list-price revenue."""
    from kpiforge.operators.margin import discount_depth_by_month as depth

    return depth(_lines(spark, folder))


def cogs_variance_vs_standard(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly line cost against catalogue standard cost per product."""
    from kpiforge.operators.margin import cogs_variance_vs_standard as variance

    return variance(_lines(spark, folder), _src(spark, folder, "products"))


def revenue_by_customer_geo_at_order(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue by the customer's home geography in force at the order date."""
    from kpiforge.operators.facts import attach_version_as_of
    from kpiforge.operators.periods import money_sum

    # Lines are summed per customer and day first; the as-of join then sees
    # one row per customer and day instead of one per line.
    orders, tasks = _orders_by_customer_and_day(spark, folder)
    per_day = marts.monthly_lines(orders).groupBy("customer_id", "order_date", "month_start").agg(
        money_sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    tagged = attach_version_as_of(per_day, _history(spark, folder), "order_date", tasks=tasks)
    return tagged.groupBy("month_start", "version_geo_id").agg(
        money_sum("revenue").alias("revenue"), F.sum("lines").alias("lines")
    )


def revenue_by_acquisition_channel_at_order(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue by the customer's acquisition channel in force at the order date."""
    from kpiforge.operators.facts import attach_version_as_of
    from kpiforge.operators.periods import money_sum

    orders, tasks = _orders_by_customer_and_day(spark, folder)
    per_day = marts.monthly_lines(orders).groupBy("customer_id", "order_date", "month_start").agg(
        money_sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    tagged = attach_version_as_of(per_day, _history(spark, folder), "order_date", tasks=tasks)
    return tagged.groupBy("month_start", "version_channel_id").agg(
        money_sum("revenue").alias("revenue"), F.sum("lines").alias("lines")
    )


def orders_with_customer_version_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged order with the customer version valid at its order date."""
    from kpiforge.operators.facts import attach_version_as_of

    orders, tasks = _orders_by_customer_and_day(spark, folder)
    joined = attach_version_as_of(orders, _history(spark, folder), "order_date", tasks=tasks)
    return joined.select("order_id", "customer_id", "order_date", "version_valid_from", "version_geo_id", "customer_sk")


def margin_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month change in gross margin by price, cost and mix of each product."""
    from kpiforge.operators.margin import margin_bridge as bridge

    return bridge(_lines(spark, folder))


def margin_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Combinations of product, channel and region that moved the gross margin from 2024 to 2025."""
    from kpiforge.operators.drivers import margin_change_drivers as drivers

    years = [(dt.date(year, 1, 1), dt.date(year, 12, 31)) for year in (2024, 2025)]
    return drivers(_lines(spark, folder), _src(spark, folder, "geo"), *years)


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Gross profit and membership fees so far per acquisition channel and month of first order."""
    from kpiforge.operators.fees import customer_lifetime_value as value

    return value(_orders(spark, folder), _events(spark, folder))


def repeat_purchase_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Which ring model owners buy next, and after how many days."""
    from kpiforge.operators.purchases import repeat_purchase_paths as paths

    return paths(_orders(spark, folder), _src(spark, folder, "products"))


def membership_in_two_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every member's states over time, each with the days on which it was believed."""
    from kpiforge.operators.two_times import membership_in_two_times as two_times

    return two_times(_src(spark, folder, "subscription_events"))


def members_as_believed(spark: SparkSession, folder: str) -> DataFrame:
    """Members at each month's end, as the ledger said that day and as it says now."""
    from kpiforge.operators.two_times import members_as_believed as by_month

    return by_month(membership_in_two_times(spark, folder))


# --- claims ------------------------------------------------------------------


def _claims(spark: SparkSession, folder: str) -> DataFrame:
    return stage_claims(_src(spark, folder, "claims"))


def cohort_warranty_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Warranty claims per unit of the sales month of the claimed order."""
    from kpiforge.operators.warranty import cohort_warranty_rate as cohort

    return cohort(_lines(spark, folder), _claims(spark, folder))


def warranty_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-period warranty and return claims per product against units sold."""
    from kpiforge.operators.warranty import warranty_rate_by_product as by_product

    return by_product(_lines(spark, folder), _claims(spark, folder), _src(spark, folder, "products"))


def claims_cost_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly claim counts and cost by claim type and resolution."""
    from kpiforge.operators.warranty import claims_cost_summary as cost

    return cost(_claims(spark, folder))


def net_revenue_after_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mart revenue net of refunded returns."""
    from kpiforge.operators.warranty import net_revenue_after_refunds as net

    return net(marts.mart_revenue_summary(_orders(spark, folder)), _claims(spark, folder))


def warranty_claim_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per claim type and number of days between sale and claim."""
    from kpiforge.operators.warranty import warranty_claim_lag as lag

    return lag(_orders(spark, folder), _claims(spark, folder))


def warranty_reserve(spark: SparkSession, folder: str) -> DataFrame:
    """Warranty cost still to come per product on units sold in the last 45 days."""
    from kpiforge.operators.warranty import warranty_reserve as reserve

    return reserve(_orders(spark, folder), _claims(spark, folder))


# --- membership --------------------------------------------------------------


def churn_hazard_by_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Observed churn per 30-day tenure period completed by 2025-12-31."""
    from kpiforge.operators.membership import churn_hazard_by_tenure as hazard

    return hazard(_events(spark, folder))


def churn_curve_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Piecewise-constant churn hazard per tenure band beside the assumed curve."""
    from kpiforge.operators.membership import churn_curve_fit as fit
    from kpiforge.operators.membership import churn_hazard_by_tenure as hazard

    return fit(spark, hazard(_events(spark, folder)))


def churn_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Effect of the first order's region, channel and ring model on the odds of cancelling."""
    from kpiforge.operators.drivers import churn_drivers as drivers
    from kpiforge.operators.membership import tenure_at_risk
    from kpiforge.operators.quality import first_orders

    first = first_orders(_orders(spark, folder)).select("customer_id", "first.*")
    known = first.join(F.broadcast(_src(spark, folder, "geo").select("geo_id", "region")), "geo_id", "left")
    known = known.join(F.broadcast(_src(spark, folder, "products").select("product_id", "ring_model")), "product_id", "left")
    members = known.select("customer_id", "region", F.col("channel_id").cast("string").alias("channel"), "ring_model")
    return drivers(tenure_at_risk(_events(spark, folder)), members)


def customers_from_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One row per buyer derived from the first staged order."""
    from kpiforge.operators.quality import customers_from_orders as derive

    return derive(_orders(spark, folder))


def attach_rate_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's new buyers taking the membership within 30 days."""
    from kpiforge.operators.membership import attach_rate_by_cohort as attach
    from kpiforge.operators.quality import customers_from_orders as derive

    return attach(derive(_orders(spark, folder)), _events(spark, folder))


def membership_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Retention triangle of signup-month cohorts through 2025-12."""
    from kpiforge.operators.membership import membership_retention_cohorts as retention

    return retention(_events(spark, folder))


def subscription_metrics_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly membership flows and balances per region of the earliest known geography."""
    from kpiforge.operators.membership import subscription_metrics_by_region as by_region

    first_geo = _history(spark, folder).groupBy("customer_id").agg(F.min_by("geo_id", "valid_from").alias("geo_id"))
    return by_region(spark, _events(spark, folder), first_geo, _src(spark, folder, "geo"))


def arr_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly ARR movement from opening to closing through new, churned and other flows."""
    from kpiforge.operators.membership import arr_bridge as bridge

    return bridge(_events(spark, folder))


def membership_revenue_recognition(spark: SparkSession, folder: str) -> DataFrame:
    """Membership fees billed, recognised and deferred per month."""
    from kpiforge.operators.fees import membership_revenue_recognition as recognition

    return recognition(_events(spark, folder))


def membership_runoff_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Today's members and their recurring revenue over the next twelve 30-day periods."""
    from kpiforge.operators.fees import membership_runoff_forecast as forecast
    from kpiforge.operators.membership import churn_hazard_by_tenure as hazard

    events = _events(spark, folder)
    return forecast(spark, events, hazard(events), float(PLAN_PRICE))


# --- quality -----------------------------------------------------------------


def defect_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count and rate of each known defect class in the raw sources."""
    from kpiforge.operators.quality import defect_profile as profile

    raw_orders = read_source(spark, folder, "order_lines")
    raw_events = read_source(spark, folder, "subscription_events")
    return profile(
        raw_orders,
        stage_orders(raw_orders),
        raw_events,
        stage_subscription_events(raw_events),
        _src(spark, folder, "customer_extracts"),
        _claims(spark, folder),
    )


def defect_injection(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders with known defects planted at key-determined rates."""
    from kpiforge.operators.quality import inject_defects

    return inject_defects(_orders(spark, folder))


def population_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row describing the data population."""
    from kpiforge.operators.quality import population_summary as summary

    return summary(_orders(spark, folder), _src(spark, folder, "customer_extracts"), _events(spark, folder),
                   _claims(spark, folder))


def late_parent_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly count of lines whose customer reached the history after the order date."""
    from kpiforge.operators.quality import late_parent_report as report

    return report(_lines(spark, folder), _src(spark, folder, "customer_extracts"))


# --- estimates ---------------------------------------------------------------


def approx_monthly_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers per month estimated with a bounded-error sketch."""
    from kpiforge.operators.estimates import approx_monthly_distinct_buyers as buyers

    return buyers(_lines(spark, folder))


def approx_customer_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lifetime revenue per customer."""
    from kpiforge.operators.estimates import approx_customer_revenue_quantiles as quantiles

    return quantiles(_lines(spark, folder))


def demand_growth_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted monthly growth and November-December lift of units sold."""
    from kpiforge.operators.estimates import demand_growth_fit as fit

    return fit(marts.mart_revenue_summary(_orders(spark, folder)))


def units_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units forecast for the three months after the calendar."""
    from kpiforge.operators.estimates import units_forecast as forecast

    return forecast(spark, marts.mart_revenue_summary(_orders(spark, folder)))


# --- landing time ------------------------------------------------------------


def month_close_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue known at month close against revenue known now, per month."""
    from kpiforge.operators.landing import month_close_restatements as restatements

    return restatements(_src(spark, folder, "order_lines"))


def kpi_revision_log(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Monthly figures after each day on which rows of the month landed.

    A new log first takes what landed by the end of 2025, then the days since, as a later run would.
    """
    from kpiforge.operators.revisions import apply_landed_days, revision_log

    path = target or new_work_dir(spark, "kpi_revisions")
    sources = [_src(spark, folder, name) for name in ("order_lines", "subscription_events", "claims")]
    for until in (dt.date(2025, 12, 31), None):
        apply_landed_days(path, *sources, until)
    return revision_log(spark, path)


def build_agreement_check(spark: SparkSession, folder: str) -> DataFrame:
    """Months where the revenue mart differs from a build taken at year end."""
    from kpiforge.operators.landing import build_agreement

    return build_agreement(_src(spark, folder, "order_lines"), dt.datetime(2026, 1, 1))


def incremental_orders_fact_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh an order fact built from lines landed before 2025-10-01 with every later line."""
    from kpiforge.operators.landing import build_orders_fact, refresh_orders_fact

    raw = _src(spark, folder, "order_lines")
    history = _history(spark, folder)
    path = new_work_dir(spark, "fct_orders_incremental")
    cutoff = dt.datetime(2025, 10, 1)
    build_orders_fact(raw, history, path, cutoff)
    return refresh_orders_fact(spark, raw, history, path, cutoff, "refresh_20251001")


# --- streaming ---------------------------------------------------------------


def orders_stream_landing(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land order lines as a stream into a staged table, each distinct line once."""
    from kpiforge.streaming.jobs import land_orders, landed_orders, source_stream

    work = target or new_work_dir(spark, "orders_stream_landing")
    q = land_orders(source_stream(spark, folder, "order_lines"), f"{work}/table", f"{work}/checkpoint")
    q.awaitTermination()
    return landed_orders(spark, f"{work}/table")


def streaming_monthly_revenue(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Monthly revenue, cogs and units kept current from streamed order lines."""
    from kpiforge.streaming.jobs import monthly_revenue_stream, source_stream

    work = target or new_work_dir(spark, "streaming_monthly_revenue")
    q = monthly_revenue_stream(source_stream(spark, folder, "order_lines"), f"{work}/result", f"{work}/checkpoint")
    q.awaitTermination()
    return read_table(spark, f"{work}/result").orderBy("month_start")


def member_state_stream(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Each member's current subscription state from the streamed ledger."""
    from kpiforge.streaming.jobs import member_state, source_stream
    from kpiforge.streaming.jobs import member_state_stream as stream_state

    work = target or new_work_dir(spark, "member_state_stream")
    q = stream_state(source_stream(spark, folder, "subscription_events"), f"{work}/changes", f"{work}/checkpoint")
    q.awaitTermination()
    return member_state(spark, f"{work}/changes")


def streaming_revenue_with_watermark(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Revenue of the months that an event-time watermark has closed."""
    from kpiforge.streaming.jobs import finalised_monthly_revenue, revenue_with_watermark_stream, source_stream

    work = target or new_work_dir(spark, "streaming_revenue_with_watermark")
    q = revenue_with_watermark_stream(source_stream(spark, folder, "order_lines"), f"{work}/months", f"{work}/checkpoint")
    q.awaitTermination()
    return finalised_monthly_revenue(spark, f"{work}/months")


def membership_reminder_stream(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """One reminder per buyer who has no membership 30 days after the first order, from both tables as streams."""
    from kpiforge.streaming.jobs import source_stream
    from kpiforge.streaming.reminders import membership_reminders, membership_reminders_stream

    work = target or new_work_dir(spark, "membership_reminder_stream")
    orders, events = (source_stream(spark, folder, name) for name in ("order_lines", "subscription_events"))
    membership_reminders_stream(orders, events, f"{work}/reminders", f"{work}/checkpoint").awaitTermination()
    return membership_reminders(spark, f"{work}/reminders")


# --- whole build -------------------------------------------------------------


def raw_sources_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Typed load and staging of the seven raw sources, with row counts.

    The other reports take ``target`` as their folder.
    """
    from kpiforge.plans.build import raw_sources_load as load

    return load(spark, folder, target or new_work_dir(spark, "staging"))


def csv_seed_export(spark: SparkSession, folder: str) -> DataFrame:
    """Staged tables exported as headered UTF-8 CSV, one folder each."""
    from kpiforge.plans.build import csv_seed_export as export

    return export(spark, folder, new_work_dir(spark, "csv_export"))


def controls_report(spark: SparkSession, folder: str) -> DataFrame:
    """All 64 declared controls over staging, dimensions, facts and marts."""
    from kpiforge.plans.build import build_tables, controls_report as report, load_raw

    raw = load_raw(spark, folder)
    work = new_work_dir(spark, "controls")
    # The report needs the history's content, not its stored steps, so it is
    # rebuilt in one pass here; the publishing build keeps the stored replay.
    history = hist.history_from_extracts(raw["customer_extracts"])
    tables = build_tables(spark, raw, history, f"{work}/tables")
    return report(spark, tables)


def kpi_build(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The whole KPI build, published only when no error control fails."""
    from kpiforge.plans.build import kpi_build as build

    return build(spark, folder, target or new_work_dir(spark, "kpi_build"))


def executive_dashboard(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Monthly dashboard figures, read by name from the marts that a new build publishes."""
    from kpiforge.plans.build import executive_dashboard as dashboard

    kpi_build(spark, folder, target)
    return dashboard(spark)


def scheduled_kpi_builds(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """A KPI build after every customer extract, with what each published and restated."""
    from kpiforge.plans.build import scheduled_kpi_builds as scheduled

    return scheduled(spark, folder, target or new_work_dir(spark, "scheduled_kpi_builds"))


def published_tables_agreement(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Compare a build over all rows with one over what had landed by the end of 2025, in every published table."""
    from kpiforge.plans import build

    work = target or new_work_dir(spark, "published_tables_agreement")
    raw = build.load_raw(spark, folder)
    landed = F.col("ingested_at") < wall_clock(dt.datetime(2026, 1, 1))
    earlier = raw | {name: raw[name].filter(landed) for name in ("order_lines", "subscription_events")}
    for side, sources in (("left", raw), ("right", earlier)):
        build.build_and_publish(spark, sources, f"{work}/{side}", build.new_build_id())
    return build.compare_builds(spark, f"{work}/left", f"{work}/right", f"{work}/disagreements-{build.new_build_id()}")


# --- SQL restatements -------------------------------------------------------------
# Plain-SQL restatements of the controls and stream results over the raw tables.

ORDERS_UNIQUE_CHECK_SQL = f"""
WITH {_q.STAGED_ORDERS}
SELECT order_id, CAST(count(*) AS BIGINT) AS n_rows FROM staged
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

ORDERS_CUSTOMER_RELATIONSHIP_CHECK_SQL = f"""
WITH {_q.STAGED_ORDERS}
SELECT order_id, customer_id, order_date FROM staged s
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_extracts c WHERE c.customer_id = s.customer_id)
"""

ORDERS_GEO_NOT_NULL_CHECK_SQL = f"""
WITH {_q.STAGED_ORDERS}
SELECT order_id, order_date, channel_id FROM staged WHERE geo_id IS NULL
"""

ORDERS_POSITIVE_VALUES_CHECK_SQL = f"""
WITH {_q.STAGED_ORDERS}
SELECT order_id, quantity, unit_price FROM staged WHERE quantity <= 0 OR unit_price <= 0
"""

CLAIMS_ORDER_RELATIONSHIP_CHECK_SQL = """
SELECT claim_id, order_id, claim_type FROM claims c
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = c.order_id)
"""

EVENT_TYPE_ACCEPTED_VALUES_CHECK_SQL = f"""
WITH {_q.STAGED_EVENTS}
SELECT event_type, CAST(count(*) AS BIGINT) AS n_rows FROM events
WHERE event_type IS NOT NULL AND event_type NOT IN ('signup', 'cancel') GROUP BY event_type
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH m AS ({marts.REVENUE_SUMMARY_MART_SQL}),
f AS ({ORDERS_FACT_SQL}),
t AS (
    SELECT (SELECT CAST(sum(revenue) AS DECIMAL(18,2)) FROM m) AS mart_total,
           (SELECT CAST(sum(revenue) AS DECIMAL(18,2)) FROM f) AS fact_total
)
SELECT mart_total, fact_total, CAST(mart_total - fact_total AS DECIMAL(18,2)) AS difference FROM t
WHERE abs(mart_total - fact_total) > 0.01 OR ((mart_total IS NULL) <> (fact_total IS NULL))
"""

MRR_TIE_OUT_SQL = f"""
WITH m AS ({marts.SUBSCRIPTION_METRICS_MART_SQL})
SELECT month_start, mrr, CAST(active_subscribers_eom * 5.99 AS DECIMAL(18,2)) AS expected_mrr FROM m
WHERE abs(mrr - active_subscribers_eom * 5.99) > 0.01
"""

ORDERS_STREAM_LANDING_SQL = f"""
WITH {_q.LANDED} SELECT * FROM landed
"""

STREAMING_MONTHLY_REVENUE_SQL = f"""
WITH m AS ({marts.REVENUE_SUMMARY_MART_SQL})
SELECT month_start, revenue, cogs, units_sold FROM m
"""

MEMBER_STATE_STREAM_SQL = f"""
WITH {_q.STAGED_EVENTS},
t AS (
    SELECT customer_id,
           count(*) FILTER (WHERE event_type = 'signup') AS signups,
           count(*) FILTER (WHERE event_type = 'cancel') AS cancels,
           min(event_date) FILTER (WHERE event_type = 'signup') AS first_signup_date,
           max(event_date) FILTER (WHERE event_type = 'cancel') AS last_cancel_date,
           sum(mrr_delta) AS net_mrr
    FROM events GROUP BY customer_id
)
SELECT customer_id, CAST(signups AS BIGINT) AS signups, CAST(cancels AS BIGINT) AS cancels, first_signup_date,
       last_cancel_date, CAST(net_mrr AS DECIMAL(18,2)) AS net_mrr, signups > cancels AS is_active
FROM t
"""

_STAGED_COUNTS = """
    SELECT 'order_lines' AS name, (SELECT count(*) FROM order_lines) AS n_raw,
           (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id, product_id, order_date, geo_id, channel_id,
                                         quantity, unit_price, unit_cost, discount_amount FROM order_lines)) AS n_staged
    UNION ALL SELECT 'customer_extracts', (SELECT count(*) FROM customer_extracts),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_extracts))
    UNION ALL SELECT 'subscription_events', (SELECT count(*) FROM subscription_events),
           (SELECT count(*) FROM (SELECT DISTINCT event_id, customer_id, event_date, event_type, plan_price, mrr_delta
                                  FROM subscription_events))
    UNION ALL SELECT 'claims', (SELECT count(*) FROM claims), (SELECT count(*) FROM claims)
    UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM products)
    UNION ALL SELECT 'geo', (SELECT count(*) FROM geo), (SELECT count(*) FROM geo)
    UNION ALL SELECT 'channels', (SELECT count(*) FROM channels), (SELECT count(*) FROM channels)
"""

RAW_SOURCES_LOAD_SQL = f"""
WITH c AS ({_STAGED_COUNTS})
SELECT name AS source, CAST(n_raw AS BIGINT) AS rows_read, CAST(n_staged AS BIGINT) AS rows_staged FROM c
"""

CSV_SEED_EXPORT_SQL = f"""
WITH c AS ({_STAGED_COUNTS})
SELECT name AS table_name, CAST(n_staged AS BIGINT) AS rows_written FROM c
"""
