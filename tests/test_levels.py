"""Steady periods against trying every cut."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from oracle import assert_same, duck
from rows import day, order, orders_df

from kpiforge.operators.levels import control_failure_levels, steady_periods
from kpiforge.operators.purchases import REPEAT_PURCHASE_PATHS_SQL, repeat_purchase_paths
from kpiforge.plans import jobs


def best_by_trying(values, price):
    n = len(values)
    found = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            spans = list(zip((0, *cuts), (*cuts, n), strict=True))
            cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in spans) + price * len(spans)
            found.append((round(cost, 6), len(spans), [0, *cuts]))
    return min(found)


def test_cuts_cost_least():
    draw = np.random.default_rng(5)
    for n in (1, 2, 5, 9, 11):
        for _ in range(6):
            values = draw.normal(0, 0.6, n) + 2 * (np.arange(n) > draw.integers(0, n))
            cost, periods, _ = best_by_trying(values, 1.0)
            cuts = steady_periods(values, 1.0)
            spans = list(zip(cuts, [*cuts[1:], n], strict=True))
            assert len(cuts) == periods and cuts[0] == 0
            assert sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in spans) + periods == pytest.approx(cost, abs=1e-5)
    # A jump by sqrt(2) costs as much as one more period.
    assert steady_periods(np.array([0.0, math.sqrt(2)]), 1.0) == [0]


def test_planted_shift_is_dated_and_noise_is_not(spark):
    # Made-up reports of a daily build: "gap" grows tenfold on Monday 2024-03-04, "noise" stays, "late" could not run at first.
    rows = []
    for i in range(126):
        at = dt.datetime(2024, 1, 1, 3) + dt.timedelta(i)
        rows += [(i, "gap", "warn", (i % 3 + 9) * (10 if i >= 63 else 1), at), (i, "noise", "warn", i * 7 % 5 + 20, at), (i, "late", "error", None if i < 60 else 0, at)]
    reports = spark.createDataFrame(rows, "build_id long, control_name string, severity string, failures long, reported_at timestamp_ntz")
    once = control_failure_levels(reports).collect()
    assert sorted(once) == sorted(control_failure_levels(reports.union(reports)).collect())
    found = {(r.control_name, r.from_week, r.to_week): (r.weeks, round(r.level, 6)) for r in once}
    last = dt.date(2024, 4, 29)
    noise = found.pop(("noise", dt.date(2024, 1, 1), last))
    assert noise[0] == 18 and 20 <= noise[1] <= 24
    assert found == {
        ("gap", dt.date(2024, 1, 1), dt.date(2024, 2, 26)): (9, 10),
        ("gap", dt.date(2024, 3, 4), last): (9, 100),
        ("late", dt.date(2024, 2, 26), last): (10, 0),
    }


def test_next_purchases(spark):
    # Made-up lines: customer 1 buys A, B (same day) and A again, customer 2 a product that the catalogue lacks.
    lines = orders_df(spark, [
        order(3, 1, "1.00", when=day(2024, 3, 1), product=1), order(2, 1, "1.00", product=2), order(1, 1, "1.00", product=1),
        order(4, 1, "1.00", customer=2, product=9), order(5, 1, "1.00", customer=2, when=day(2024, 1, 20), product=9),
        *[order(6 + i, 1, "1.00", customer=3000000000100, product=1) for i in range(3)],
    ])
    products = spark.createDataFrame([(1, "A"), (2, "B")], "product_id long, ring_model string")
    found = {(r.from_model, r.to_model): (r.purchases, r.median_days) for r in repeat_purchase_paths(lines, products).collect()}
    assert found == {("A", "B"): (1, 0.0), ("B", "A"): (1, 46.0), (None, None): (1, 5.0)}


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_purchase_paths_equal_sql(spark, tables, request):
    folder = request.getfixturevalue(tables)
    assert_same(jobs.repeat_purchase_paths(spark, folder), duck(folder), REPEAT_PURCHASE_PATHS_SQL)
    assert jobs.control_failure_levels(spark, folder).count() > 0
