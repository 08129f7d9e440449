"""Membership analytics over the billing ledger.

Each member's subscription span is reduced to one row (start and stop)
before any counting, so every report below aggregates per member first and
never pairs members with each other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions import sqltext as _q
from kpiforge.functions.calendar import CALENDAR_END, CALENDAR_START, month_start
from kpiforge.functions.money import MONEY, pct
from kpiforge.operators.marts import SUBSCRIPTION_METRICS_MART_SQL
from kpiforge.operators.periods import fill_months, monthly_counts, running_balance

# Monthly churn hazard by tenure band that the business plan assumes, in percent.
ASSUMED_CHURN_BANDS = [("1", 1, 1, 12.0), ("2", 2, 2, 8.0), ("3", 3, 3, 6.0), ("4-6", 4, 6, 4.0), ("7+", 7, None, 2.0)]

# The marketplace consolidated account books sales for many buyers; it is not one buyer.
MARKETPLACE_ACCOUNT = 3000000000100


def member_spans(events: DataFrame) -> DataFrame:
    """Per member: ``start`` (first exact ``signup``) and ``stop`` (first exact ``cancel`` on or after it).

    Members without a signup are left out. Everything is aggregated before it
    is shuffled: starts are a per-member minimum, and cancels are first cut
    down to distinct (member, day) pairs, so even a member holding a large
    share of the ledger sends at most one row per calendar day to the join.
    """
    starts = (
        events.filter(F.col("event_type") == "signup")
        .groupBy("customer_id")
        .agg(F.min("event_date").alias("start"))
    )
    cancel_days = events.filter(F.col("event_type") == "cancel").select("customer_id", "event_date").distinct()
    stops = (
        cancel_days.join(starts, "customer_id")
        .filter(F.col("event_date") >= F.col("start"))
        .groupBy("customer_id")
        .agg(F.min("event_date").alias("stop"))
    )
    return starts.join(stops, "customer_id", "left").select("customer_id", "start", "stop")


def tenure_at_risk(events: DataFrame, as_of: dt.date = CALENDAR_END, period_days: int = 30) -> DataFrame:
    """Each member's last tenure period at risk of a cancel, and the period of the cancel, if any.

    Period ``t`` covers days ``(t-1)*p+1 .. t*p`` after the start. A member is
    at risk in ``t`` when the period is complete by ``as_of`` and no stop came before it.
    """
    spans = member_spans(events)
    elapsed = F.datediff(F.lit(as_of), F.col("start"))
    completed = F.floor(elapsed / period_days)
    stop_day = F.datediff(F.col("stop"), F.col("start"))
    stop_period = F.ceil(stop_day / period_days)
    last_at_risk = F.when(F.col("stop").isNull(), completed).otherwise(F.least(completed, stop_period))
    return spans.select(
        "customer_id",
        last_at_risk.cast("int").alias("last_at_risk"),
        F.when(
            F.col("stop").isNotNull() & (stop_day >= 1) & (stop_period <= completed), stop_period
        ).cast("int").alias("cancel_period"),
    )


def churn_hazard_by_tenure(events: DataFrame, as_of: dt.date = CALENDAR_END, period_days: int = 30) -> DataFrame:
    """Share of members at risk who cancel in each tenure period completed by ``as_of``.

    The at-risk count of a period is a reverse running sum over the small
    histogram of the members' last periods (see :func:`tenure_at_risk`).
    """
    per_member = tenure_at_risk(events, as_of, period_days)
    reach = per_member.filter(F.col("last_at_risk") >= 1).groupBy(F.col("last_at_risk").alias("tenure_period")).agg(
        F.count(F.lit(1)).alias("_reach")
    )
    cancels = per_member.filter(F.col("cancel_period").isNotNull()).groupBy(
        F.col("cancel_period").alias("tenure_period")
    ).agg(F.count(F.lit(1)).alias("cancels"))
    periods = reach.agg(F.max("tenure_period").alias("_max")).select(
        F.explode(F.sequence(F.lit(1), F.col("_max"))).alias("tenure_period")
    )
    grid = periods.join(reach, "tenure_period", "left").join(cancels, "tenure_period", "left")
    down = Window.orderBy(F.col("tenure_period").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = grid.withColumns(
        {
            "at_risk": F.sum(F.coalesce("_reach", F.lit(0))).over(down).cast("bigint"),
            "cancels": F.coalesce("cancels", F.lit(0)).cast("bigint"),
        }
    )
    return out.filter(F.col("at_risk") > 0).select(
        F.col("tenure_period").cast("int").alias("tenure_period"),
        "at_risk",
        "cancels",
        pct(F.col("cancels"), F.col("at_risk"), 2).alias("hazard_pct"),
    ).orderBy("tenure_period")


def churn_curve_fit(spark: SparkSession, hazard: DataFrame) -> DataFrame:
    """Maximum-likelihood hazard per tenure band beside the assumed curve.

    A piecewise-constant hazard's estimate in a band is its summed cancels
    over its summed members at risk.
    """
    bands = spark.createDataFrame(ASSUMED_CHURN_BANDS, "band string, lo int, hi int, assumed_pct double")
    tagged = hazard.join(
        F.broadcast(bands),
        (F.col("tenure_period") >= F.col("lo")) & (F.col("hi").isNull() | (F.col("tenure_period") <= F.col("hi"))),
    )
    sums = tagged.groupBy("band").agg(F.sum("at_risk").alias("at_risk"), F.sum("cancels").alias("cancels"))
    out = bands.join(sums, "band", "left").withColumns(
        {
            "at_risk": F.coalesce("at_risk", F.lit(0)).cast("bigint"),
            "cancels": F.coalesce("cancels", F.lit(0)).cast("bigint"),
        }
    )
    return out.select(
        "band", "at_risk", "cancels", pct(F.col("cancels"), F.col("at_risk"), 2).alias("fitted_pct"), "assumed_pct"
    ).orderBy("lo")


def attach_rate_by_cohort(
    first_orders: DataFrame, events: DataFrame, as_of: dt.date = CALENDAR_END, window_days: int = 30,
    exclude: tuple[int, ...] = (MARKETPLACE_ACCOUNT,),
) -> DataFrame:
    """Share of each month's new buyers who sign up within ``window_days`` of their first order."""
    buyers = first_orders.filter(~F.col("customer_id").isin(*exclude)).select("customer_id", "signup_date")
    signups = events.filter(F.col("event_type") == "signup").select(
        F.col("customer_id").alias("_cid"), "event_date"
    )
    in_window = (F.col("customer_id") == F.col("_cid")) & F.datediff("event_date", "signup_date").between(
        0, window_days
    )
    attached = buyers.join(signups, in_window, "left_semi").select("customer_id", F.lit(True).alias("_attached"))
    flagged = buyers.join(attached, "customer_id", "left")
    per = flagged.groupBy(month_start("signup_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("_attached").isNotNull()).alias("attached")
    )
    return per.select(
        "month_start",
        "buyers",
        "attached",
        pct(F.col("attached"), F.col("buyers"), 2).alias("attach_rate_pct"),
        (F.date_add(F.last_day("month_start"), window_days) > F.lit(as_of)).alias("attach_window_open"),
    )


def membership_retention_cohorts(events: DataFrame, last_month: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """Retention triangle: per signup month, members still active at the end of each later month.

    Cohort sizes and stop counts are histograms per (cohort, month); the
    triangle is their cumulative difference, never a pairing of members.
    """
    spans = member_spans(events).withColumns(
        {"cohort_month": month_start("start"), "_stop_month": month_start("stop")}
    )
    end = F.lit(last_month)
    sizes = spans.filter(F.col("cohort_month") <= end).groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    stops = spans.filter(F.col("_stop_month").isNotNull()).groupBy(
        "cohort_month", F.col("_stop_month").alias("month_start")
    ).agg(F.count(F.lit(1)).alias("_stops"))
    grid = sizes.withColumn(
        "month_start", F.explode(F.sequence(F.col("cohort_month"), end, F.expr("interval 1 month")))
    )
    tri = grid.join(stops, ["cohort_month", "month_start"], "left")
    upto = Window.partitionBy("cohort_month").orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    tri = tri.withColumn("active", F.col("cohort_size") - F.sum(F.coalesce("_stops", F.lit(0))).over(upto))
    months_since = (F.year("month_start") - F.year("cohort_month")) * 12 + F.month("month_start") - F.month(
        "cohort_month"
    )
    return tri.select(
        "cohort_month",
        "month_start",
        months_since.cast("int").alias("months_since"),
        "cohort_size",
        F.col("active").cast("bigint").alias("active"),
        pct(F.col("active"), F.col("cohort_size"), 2).alias("retention_pct"),
    )


def subscription_metrics_by_region(
    spark: SparkSession,
    events: DataFrame,
    first_geo: DataFrame,
    geo: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """Membership flows and balances per sales region of each member's earliest geography.

    ``first_geo`` has one row per customer (``customer_id``, ``geo_id``), so
    joining it never multiplies events. Every region seen gets all months.
    """
    in_cal = events.filter(F.col("event_date").between(F.lit(start), F.lit(end)))
    regions = first_geo.join(geo.select("geo_id", "region"), "geo_id", "left").select("customer_id", "region")
    tagged = in_cal.join(regions, "customer_id", "left").withColumn("month_start", month_start("event_date"))
    monthly = monthly_counts(
        tagged,
        "event_type",
        {"new_subscribers": "signup", "churned_subscribers": "cancel"},
        {"mrr_delta": F.sum("mrr_delta").cast(MONEY)},
        by=["region"],
    )
    seen = monthly.select("region").distinct()
    filled = fill_months(
        monthly,
        start,
        end,
        {"new_subscribers": "bigint", "churned_subscribers": "bigint", "mrr_delta": "decimal(18,2)"},
        by_values=seen,
    )
    balances = running_balance(
        filled,
        {
            "active_subscribers_eom": F.col("new_subscribers") - F.col("churned_subscribers"),
            "mrr": F.col("mrr_delta"),
        },
        by=["region"],
    )
    return balances.select(
        "region",
        "month_start",
        "new_subscribers",
        "churned_subscribers",
        "active_subscribers_eom",
        F.col("mrr").cast(MONEY).alias("mrr"),
    )


def roll_forward_violations(mart: DataFrame) -> DataFrame:
    """Months and rules where the member balance fails to roll forward.

    ``roll_forward``: opening + new - churned differs from closing. ``carry``:
    opening differs from the previous closing (0 in the first month).
    ``negative``: closing below zero.
    """
    prev = F.coalesce(F.lag("active_subscribers_eom").over(Window.orderBy("month_start")), F.lit(0))
    checked = mart.select(
        "month_start",
        F.array(
            F.when(
                F.col("active_subscribers_bom") + F.col("new_subscribers") - F.col("churned_subscribers")
                != F.col("active_subscribers_eom"),
                F.lit("roll_forward"),
            ),
            F.when(F.col("active_subscribers_bom") != prev, F.lit("carry")),
            F.when(F.col("active_subscribers_eom") < 0, F.lit("negative")),
        ).alias("_rules"),
    )
    return checked.select("month_start", F.explode("_rules").alias("rule")).filter(F.col("rule").isNotNull())


# Plain-SQL restatements of the membership analytics over the raw tables.
CHURN_HAZARD_BY_TENURE_SQL = f"""
WITH {_q.STAGED_EVENTS}, {_q.SPANS},
p AS (
    SELECT start, stop, date_diff('day', start, stop) AS sd,
           unnest(generate_series(1, date_diff('day', start, DATE '2025-12-31') // 30)) AS t
    FROM spans WHERE date_diff('day', start, DATE '2025-12-31') >= 30
),
r AS (
    SELECT t,
           count(*) FILTER (WHERE stop IS NULL OR sd >= (t - 1) * 30 + 1) AS at_risk,
           count(*) FILTER (WHERE stop IS NOT NULL AND sd BETWEEN (t - 1) * 30 + 1 AND t * 30) AS cancels
    FROM p GROUP BY t
)
SELECT CAST(t AS INTEGER) AS tenure_period, CAST(at_risk AS BIGINT) AS at_risk, CAST(cancels AS BIGINT) AS cancels,
       {_q.pct('cancels', 'at_risk', 2)} AS hazard_pct
FROM r WHERE at_risk > 0 ORDER BY 1
"""

CHURN_CURVE_FIT_SQL = f"""
WITH hz AS ({CHURN_HAZARD_BY_TENURE_SQL}),
bands(band, lo, hi, assumed_pct) AS (
    VALUES ('1', 1, 1, 12.0), ('2', 2, 2, 8.0), ('3', 3, 3, 6.0), ('4-6', 4, 6, 4.0), ('7+', 7, NULL, 2.0)
),
s AS (
    SELECT b.band, b.lo, b.assumed_pct, coalesce(sum(h.at_risk), 0) AS at_risk, coalesce(sum(h.cancels), 0) AS cancels
    FROM bands b LEFT JOIN hz h ON h.tenure_period >= b.lo AND (b.hi IS NULL OR h.tenure_period <= b.hi)
    GROUP BY b.band, b.lo, b.assumed_pct
)
SELECT band, CAST(at_risk AS BIGINT) AS at_risk, CAST(cancels AS BIGINT) AS cancels,
       {_q.pct('cancels', 'at_risk', 2)} AS fitted_pct, CAST(assumed_pct AS DOUBLE) AS assumed_pct
FROM s ORDER BY lo
"""

CUSTOMERS_FROM_ORDERS_SQL = f"""
WITH {_q.STAGED_ORDERS},
r AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY order_date, order_id, product_id, channel_id, geo_id NULLS FIRST) AS rn,
           count(*) OVER (PARTITION BY customer_id) AS n
    FROM staged
)
SELECT customer_id, order_date AS signup_date, geo_id, channel_id AS acquisition_channel_id,
       order_id AS first_order_id, CAST(n AS BIGINT) AS order_count
FROM r WHERE rn = 1
"""

ATTACH_RATE_BY_COHORT_SQL = f"""
WITH f AS ({CUSTOMERS_FROM_ORDERS_SQL}),
b AS (
    SELECT f.customer_id, f.signup_date,
           EXISTS (SELECT 1 FROM subscription_events e
                   WHERE e.customer_id = f.customer_id AND e.event_type = 'signup'
                     AND date_diff('day', f.signup_date, e.event_date) BETWEEN 0 AND 30) AS attached
    FROM f WHERE f.customer_id <> 3000000000100
),
m AS (
    SELECT CAST(date_trunc('month', signup_date) AS DATE) AS month_start, count(*) AS buyers,
           count(*) FILTER (WHERE attached) AS n_attached
    FROM b GROUP BY 1
)
SELECT month_start, CAST(buyers AS BIGINT) AS buyers, CAST(n_attached AS BIGINT) AS attached,
       {_q.pct('n_attached', 'buyers', 2)} AS attach_rate_pct,
       last_day(month_start) + 30 > DATE '2025-12-31' AS attach_window_open
FROM m
"""

MEMBERSHIP_RETENTION_COHORTS_SQL = f"""
WITH {_q.STAGED_EVENTS}, {_q.SPANS},
c AS (SELECT CAST(date_trunc('month', start) AS DATE) AS cohort_month, stop FROM spans),
grid AS (
    SELECT DISTINCT cohort_month,
           CAST(unnest(generate_series(CAST(cohort_month AS TIMESTAMP), TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS DATE)
               AS month_start
    FROM c WHERE cohort_month <= DATE '2025-12-01'
),
t AS (
    SELECT g.cohort_month, g.month_start, count(*) AS size,
           count(*) FILTER (WHERE c.stop IS NULL OR c.stop > last_day(g.month_start)) AS act
    FROM grid g JOIN c ON c.cohort_month = g.cohort_month
    GROUP BY 1, 2
)
SELECT cohort_month, month_start, CAST(date_diff('month', cohort_month, month_start) AS INTEGER) AS months_since,
       CAST(size AS BIGINT) AS cohort_size, CAST(act AS BIGINT) AS active, {_q.pct('act', 'size', 2)} AS retention_pct
FROM t
"""

SUBSCRIPTION_METRICS_BY_REGION_SQL = f"""
WITH {_q.STAGED_EVENTS}, {_q.HISTORY}, {_q.CAL_MONTHS},
fg AS (SELECT customer_id, arg_min(geo_id, valid_from) AS geo_id FROM history GROUP BY 1),
t AS (
    SELECT e.*, g.region, CAST(date_trunc('month', e.event_date) AS DATE) AS month_start
    FROM events e LEFT JOIN fg ON fg.customer_id = e.customer_id LEFT JOIN geo g ON g.geo_id = fg.geo_id
    WHERE e.event_date BETWEEN {_q.CAL_START} AND {_q.CAL_END}
),
m AS (
    SELECT region, month_start, count(*) FILTER (WHERE event_type = 'signup') AS n_new,
           count(*) FILTER (WHERE event_type = 'cancel') AS n_churn, sum(mrr_delta) AS delta
    FROM t GROUP BY 1, 2
),
regions AS (SELECT DISTINCT region FROM m),
f AS (
    SELECT r.region, months.month_start, coalesce(m.n_new, 0) AS n_new, coalesce(m.n_churn, 0) AS n_churn,
           coalesce(m.delta, 0) AS delta
    FROM regions r CROSS JOIN months
    LEFT JOIN m ON m.region IS NOT DISTINCT FROM r.region AND m.month_start = months.month_start
)
SELECT region, month_start, CAST(n_new AS BIGINT) AS new_subscribers, CAST(n_churn AS BIGINT) AS churned_subscribers,
       CAST(sum(n_new - n_churn) OVER (PARTITION BY region ORDER BY month_start) AS BIGINT) AS active_subscribers_eom,
       CAST(sum(delta) OVER (PARTITION BY region ORDER BY month_start) AS DECIMAL(18,2)) AS mrr
FROM f
"""

SUBSCRIBER_ROLL_FORWARD_CHECK_SQL = f"""
WITH mart AS ({SUBSCRIPTION_METRICS_MART_SQL}),
p AS (SELECT *, coalesce(lag(active_subscribers_eom) OVER (ORDER BY month_start), 0) AS prev FROM mart)
SELECT month_start, 'roll_forward' AS rule FROM p
WHERE active_subscribers_bom + new_subscribers - churned_subscribers <> active_subscribers_eom
UNION ALL SELECT month_start, 'carry' FROM p WHERE active_subscribers_bom <> prev
UNION ALL SELECT month_start, 'negative' FROM p WHERE active_subscribers_eom < 0
"""


def arr_bridge(
    staged_events: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Monthly ARR movement: opening, new, churned, other and closing ARR.

    Every flow is twelve times the month's summed ``mrr_delta`` of exact
    ``signup`` events (new), exact ``cancel`` events (churned, negative) and
    any other type (other). Closing ARR is the running sum of all flows, so it
    equals the subscription mart's ARR; opening ARR is the previous month's
    closing, 0 in the first month. Every calendar month has a row.
    """
    events = staged_events.filter(F.col("event_date").between(F.lit(start), F.lit(end))).withColumn(
        "month_start", month_start("event_date")
    )
    kind = F.col("event_type")
    zero = F.lit(0).cast(MONEY)

    def flow(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("mrr_delta")).otherwise(zero)).cast(MONEY)

    monthly = events.groupBy("month_start").agg(
        flow(kind == "signup").alias("new_mrr"),
        flow(kind == "cancel").alias("churned_mrr"),
        flow(~kind.isin("signup", "cancel") | kind.isNull()).alias("other_mrr"),
    )
    filled = fill_months(
        monthly, start, end, {"new_mrr": "decimal(18,2)", "churned_mrr": "decimal(18,2)", "other_mrr": "decimal(18,2)"}
    )
    total = F.col("new_mrr") + F.col("churned_mrr") + F.col("other_mrr")
    balances = running_balance(filled, {"_closing_mrr": total})
    ordered = Window.orderBy("month_start")
    twelve = F.lit(12)
    return balances.select(
        "month_start",
        F.coalesce(F.lag(F.col("_closing_mrr") * twelve).over(ordered), zero).cast(MONEY).alias("opening_arr"),
        (F.col("new_mrr") * twelve).cast(MONEY).alias("new_arr"),
        (F.col("churned_mrr") * twelve).cast(MONEY).alias("churned_arr"),
        (F.col("other_mrr") * twelve).cast(MONEY).alias("other_arr"),
        (F.col("_closing_mrr") * twelve).cast(MONEY).alias("closing_arr"),
    ).orderBy("month_start")


ARR_BRIDGE_SQL = f"""
WITH {_q.STAGED_EVENTS}, {_q.CAL_MONTHS},
m AS (
    SELECT CAST(date_trunc('month', event_date) AS DATE) AS month_start,
           coalesce(sum(mrr_delta) FILTER (WHERE event_type = 'signup'), 0) AS n_mrr,
           coalesce(sum(mrr_delta) FILTER (WHERE event_type = 'cancel'), 0) AS c_mrr,
           coalesce(sum(mrr_delta) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('signup', 'cancel')), 0) AS o_mrr
    FROM events WHERE event_date BETWEEN {_q.CAL_START} AND {_q.CAL_END}
    GROUP BY 1
),
f AS (
    SELECT months.month_start, coalesce(n_mrr, 0) AS n_mrr, coalesce(c_mrr, 0) AS c_mrr, coalesce(o_mrr, 0) AS o_mrr
    FROM months LEFT JOIN m USING (month_start)
),
b AS (SELECT *, sum(n_mrr + c_mrr + o_mrr) OVER (ORDER BY month_start ROWS UNBOUNDED PRECEDING) AS closing FROM f)
SELECT month_start,
       CAST(coalesce(lag(closing) OVER (ORDER BY month_start), 0) * 12 AS DECIMAL(18,2)) AS opening_arr,
       CAST(n_mrr * 12 AS DECIMAL(18,2)) AS new_arr,
       CAST(c_mrr * 12 AS DECIMAL(18,2)) AS churned_arr,
       CAST(o_mrr * 12 AS DECIMAL(18,2)) AS other_arr,
       CAST(closing * 12 AS DECIMAL(18,2)) AS closing_arr
FROM b ORDER BY month_start
"""
