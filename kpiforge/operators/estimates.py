"""Estimates and fitted models: sketches for scale, least squares for the demand curve.

Sketches keep state per group bounded however many rows arrive: HyperLogLog++
registers for distinct buyers and a Greenwald-Khanna summary for quantiles.
The demand model is fitted from nine sums computed in one aggregate; the 3x3
normal equations are then solved with column expressions, so the fit stays a
lazy one-row DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.money import MONEY
from kpiforge.operators.periods import money_sum

# Relative standard deviation of the distinct-count sketch: 0.5% keeps a
# 2% error bound four standard deviations away.
DISTINCT_RSD = 0.005
# Rank accuracy of the quantile summary: relative rank error 1/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_monthly_distinct_buyers(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL buyers per month (HyperLogLog++)."""
    return lines.groupBy("month_start").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("buyers_estimate")
    )


def approx_customer_revenue_quantiles(
    lines: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of lifetime revenue per customer, one row per quantile.

    Lifetime revenue is one partial aggregate per customer; the quantile
    summary then merges per partition, so no task ever holds all customers.
    """
    lifetime = (
        lines.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(money_sum("revenue").alias("lifetime_revenue"))
    )
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = lifetime.agg(F.percentile_approx("lifetime_revenue", qs, accuracy).alias("_v"))
    return est.select(F.posexplode("_v").alias("_i", "value")).select(
        F.element_at(qs, F.col("_i") + 1).cast("double").alias("quantile"), F.col("value").cast(MONEY).alias("value")
    )


def _det3(a, b, c, d, e, f, g, h, i) -> Column:
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def fit_log_linear_season(points: DataFrame, origin: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Least squares of ``ln(units) = a + b*m + c*s`` over monthly points.

    ``points`` has ``month_start`` and ``units_sold > 0``; ``m`` is months
    since ``origin`` and ``s`` flags November and December. Returns one row
    with ``a``, ``b``, ``c`` and ``points`` (NULL coefficients when the
    points do not determine the fit).
    """
    m = ((F.year("month_start") - origin.year) * 12 + F.month("month_start") - origin.month).cast("double")
    s = F.when(F.month("month_start").isin(11, 12), F.lit(1.0)).otherwise(F.lit(0.0))
    y = F.log(F.col("units_sold").cast("double"))
    xs = points.filter(F.col("units_sold") > 0).select(m.alias("m"), s.alias("s"), y.alias("y"))
    sums = xs.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("m").alias("sm"),
        F.sum("s").alias("ss"),
        F.sum(F.col("m") * F.col("m")).alias("smm"),
        F.sum(F.col("m") * F.col("s")).alias("sms"),
        F.sum(F.col("s") * F.col("s")).alias("sss"),
        F.sum("y").alias("sy"),
        F.sum(F.col("m") * F.col("y")).alias("smy"),
        F.sum(F.col("s") * F.col("y")).alias("ssy"),
    )
    c = {k: F.col(k) for k in ["n", "sm", "ss", "smm", "sms", "sss", "sy", "smy", "ssy"]}
    n = c["n"].cast("double")
    det = _det3(n, c["sm"], c["ss"], c["sm"], c["smm"], c["sms"], c["ss"], c["sms"], c["sss"])
    da = _det3(c["sy"], c["sm"], c["ss"], c["smy"], c["smm"], c["sms"], c["ssy"], c["sms"], c["sss"])
    db = _det3(n, c["sy"], c["ss"], c["sm"], c["smy"], c["sms"], c["ss"], c["ssy"], c["sss"])
    dc = _det3(n, c["sm"], c["sy"], c["sm"], c["smm"], c["smy"], c["ss"], c["sms"], c["ssy"])
    ok = F.abs(det) > F.lit(1e-9)
    return sums.select(
        F.when(ok, da / det).alias("a"),
        F.when(ok, db / det).alias("b"),
        F.when(ok, dc / det).alias("c"),
        c["n"].cast("bigint").alias("points"),
    )


def demand_growth_fit(revenue_mart: DataFrame) -> DataFrame:
    """Monthly growth, November-December lift and base units fitted to units sold."""
    fit = fit_log_linear_season(revenue_mart)
    return fit.select(
        (100 * (F.exp("b") - 1)).alias("monthly_growth_pct"),
        F.exp("c").alias("seasonal_factor"),
        F.exp("a").alias("base_units"),
        "points",
    )


def units_forecast(
    spark: SparkSession,
    revenue_mart: DataFrame,
    first_month: dt.date = dt.date(2026, 1, 1),
    horizon: int = 3,
    origin: dt.date = dt.date(2024, 1, 1),
) -> DataFrame:
    """Units forecast for ``horizon`` months from ``first_month`` using the fitted model."""
    fit = fit_log_linear_season(revenue_mart, origin)
    offsets = fit.select("a", "b", "c", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("_k"))
    months = offsets.withColumn("month_start", F.add_months(F.lit(first_month), F.col("_k")))
    m = ((F.year("month_start") - origin.year) * 12 + F.month("month_start") - origin.month).cast("double")
    s = F.when(F.month("month_start").isin(11, 12), F.lit(1.0)).otherwise(F.lit(0.0))
    return months.select(
        "month_start", F.exp(F.col("a") + F.col("b") * m + F.col("c") * s).alias("units_forecast")
    ).orderBy("month_start")
