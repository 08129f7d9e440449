"""Sketches and fitted models against exact or brute-force answers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from kpiforge.plans import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    import os

    return os.path.join(data_dir, "sf0.01")


def test_distinct_buyers_within_two_percent(spark, folder):
    est = {r.month_start: r.buyers_estimate for r in jobs.approx_monthly_distinct_buyers(spark, folder).collect()}
    from kpiforge.operators.marts import monthly_lines
    from pyspark.sql import functions as F

    exact = {
        r.month_start: r.n
        for r in monthly_lines(jobs.staged_orders(spark, folder))
        .groupBy("month_start").agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.02 * n


def test_quantiles_are_values_within_rank_error(spark, folder):
    from pyspark.sql import functions as F

    from kpiforge.operators.marts import monthly_lines

    lifetime = sorted(
        r.v for r in monthly_lines(jobs.staged_orders(spark, folder))
        .filter("customer_id IS NOT NULL").groupBy("customer_id").agg(F.sum("revenue").alias("v")).collect()
    )
    n = len(lifetime)
    for r in jobs.approx_customer_revenue_quantiles(spark, folder).collect():
        target = math.ceil(r.quantile * n)
        ranks = [i + 1 for i, v in enumerate(lifetime) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_growth_fit_matches_least_squares(spark, folder):
    mart = jobs.revenue_summary_mart(spark, folder).collect()
    pts = [(r.month_start, r.units_sold) for r in mart if r.units_sold > 0]
    x = np.array([[1.0, (d.year - 2024) * 12 + d.month - 1, 1.0 if d.month in (11, 12) else 0.0] for d, _ in pts])
    y = np.log([u for _, u in pts])
    a, b, c = np.linalg.lstsq(x, y, rcond=None)[0]
    fit = jobs.demand_growth_fit(spark, folder).first()
    assert fit.points == len(pts)
    assert fit.monthly_growth_pct == pytest.approx(100 * (math.exp(b) - 1), rel=1e-9)
    assert fit.seasonal_factor == pytest.approx(math.exp(c), rel=1e-9)
    assert fit.base_units == pytest.approx(math.exp(a), rel=1e-9)
    fc = jobs.units_forecast(spark, folder).collect()
    assert [r.month_start.month for r in fc] == [1, 2, 3]
    for i, r in enumerate(fc):
        assert r.units_forecast == pytest.approx(math.exp(a + b * (24 + i)), rel=1e-9)
