"""Drivers of margin and churn, planted in made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from kpiforge.operators.drivers import churn_drivers, margin_change_drivers

YEARS = [(dt.date(y, 1, 1), dt.date(y, 12, 31)) for y in (2024, 2025)]


def margin_rows(cost):
    """Equal made-up sales of every product, channel and region; ``cost`` gives the cost in the second year."""
    rows = []
    for p, c, g in itertools.product(range(5), range(3), (1, 2, 3, None)):
        rows.append((dt.date(2024, 5, 5), p, c, g, 100.0 + p, 40.0))
        rows.append((dt.date(2025, 5, 5), p, c, g, 100.0 + p, cost(p, c, g)))
    return rows


@pytest.mark.parametrize("cost, expected", [
    (lambda p, c, g: 80.0 if (p, c, g) == (2, 1, 3) else 40.0, [("product_id + channel_id + region", 2, 1, "west")]),
    (lambda p, c, g: 60.0 if c == 1 else 40.0, [("channel_id", None, 1, None)]),
    (lambda p, c, g: 90.0 if p == 4 and g is None else 30.0 if c == 2 and g == 1 else 40.0, [("product_id + region", 4, None, None), ("channel_id + region", None, 2, "north")]),
    (lambda p, c, g: 40.0, []),
])
def test_planted_combination_is_found(spark, cost, expected):
    lines = spark.createDataFrame(margin_rows(cost), "order_date date, product_id long, channel_id long, geo_id long, revenue double, cogs double")
    geo = spark.createDataFrame([(1, "north"), (2, "east"), (3, "west")], "geo_id long, region string")
    found = margin_change_drivers(lines, geo, *YEARS).collect()
    assert [(r.slice, r.product_id, r.channel_id, r.region) for r in found[:-1]] == expected
    before, after = ([r for r in margin_rows(cost) if r[0].year == y] for y in (2024, 2025))
    margin = [100 * (1 - sum(r[5] for r in rows) / sum(r[4] for r in rows)) for rows in (before, after)]
    assert sum(r.effect_points for r in found) == pytest.approx(margin[1] - margin[0], abs=1e-3)
    assert margin_change_drivers(lines.where("false"), geo, *YEARS).count() == 0


def test_churn_effects_solve_the_likelihood(spark):
    # Made-up members; those of region b cancel twice as often, and nobody cancels beyond period 6.
    draw = np.random.default_rng(3)
    members, risk = [], []
    for i in range(4000):
        region, channel, model = draw.choice(["a", "b", None]), draw.choice(["1", "2"]), draw.choice(["x", "y", "z"])
        last = int(draw.integers(1, 9))
        chances = draw.random(6) < (0.2 if region == "b" else 0.1)
        cancel = next((k + 1 for k in range(min(last, 6)) if chances[k]), None)
        if i % 50:
            members.append((i, region, channel, model))
        risk.append((i, cancel or last, cancel))
    risk_table = spark.createDataFrame(risk, "customer_id long, last_at_risk int, cancel_period int").repartition(3)
    member_table = spark.createDataFrame(members, "customer_id long, region string, channel string, ring_model string")
    found = {(r.factor, r.level): r for r in churn_drivers(risk_table, member_table).collect()}

    known = {i: levels for i, *levels in members}
    band = lambda t: t if t < 4 else 4
    rows = [(band(t), *known.get(i, (None,) * 3), cancel == t) for i, last, cancel in risk for t in range(1, last + 1) if t <= 6]
    for (factor, level), r in found.items():
        at = 1 + ("region", "channel", "ring_model").index(factor)
        own = [x for x in rows if x[at] == level]
        assert (r.at_risk, r.cancels) == (len(own), sum(x[4] for x in own))
    # At the optimum each effect equals the cancels that the rest of the model doesn't expect.
    effect = {k: np.log(r.odds_ratio) for k, r in found.items()}
    odds = np.array([sum(effect[f, x[1 + n]] for n, f in enumerate(("region", "channel", "ring_model"))) for x in rows])
    bands, cancelled = np.array([x[0] for x in rows]), np.array([x[4] for x in rows])
    expected = np.zeros(len(rows))
    for b in set(bands):
        low, high = -20.0, 20.0
        for _ in range(80):  # the constant under which a band's expected cancels equal those seen
            middle = (low + high) / 2
            chance = 1 / (1 + np.exp(-(odds[bands == b] + middle)))
            low, high = (middle, high) if chance.sum() < cancelled[bands == b].sum() else (low, middle)
        expected[bands == b] = chance
    for (factor, level), value in effect.items():
        own = np.array([x[1 + ("region", "channel", "ring_model").index(factor)] == level for x in rows])
        assert value == pytest.approx((cancelled[own] - expected[own]).sum(), abs=1e-4)
    assert found["region", "b"].odds_ratio > 1.4 > found["region", "a"].odds_ratio
