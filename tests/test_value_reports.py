"""Margin, fee, reserve and control trend reports against plain row-by-row calculations."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from rows import claim, claims_df, day, event, events_df, order, orders_df, stamp

from kpiforge.operators import fees, margin, marts, warranty
from kpiforge.operators.controls import controls_history
from kpiforge.operators.membership import churn_hazard_by_tenure
from kpiforge.plans import jobs

MONTHS = [dt.date(y, m, 1) for y in (2024, 2025) for m in range(1, 13)]
LAST_DAY = dt.date(2025, 12, 31)


def cents(value) -> Decimal:
    """Rounded half away from zero to cents."""
    sign = -1 if value < 0 else 1
    whole = (abs(Fraction(value)) * 100 + Fraction(1, 2)).__floor__()
    return Decimal(sign * whole) / 100


def month(d):
    return d.replace(day=1)


def members_of(events):
    """Start, stop and price per member."""
    by = defaultdict(list)
    for e in events:
        by[e.customer_id].append(e)
    out = {}
    for customer, es in by.items():
        starts = [e.event_date for e in es if e.event_type == "signup"]
        if starts:
            start = min(starts)
            stops = [e.event_date for e in es if e.event_type == "cancel" and e.event_date >= start]
            price = max(e.plan_price for e in es if e.event_type == "signup" and e.event_date == start)
            out[customer] = (start, min(stops, default=None), price)
    return out


def fee_days(members):
    """Per member: (day, billed, recognised) for each day on which fees move."""
    for customer, (start, stop, price) in members.items():
        begins = start
        while begins <= LAST_DAY and (stop is None or begins < stop):
            yield customer, begins, Fraction(price), Fraction(0)
            for i in range(30):
                yield customer, begins + dt.timedelta(i), Fraction(0), Fraction(price) / 30
            begins += dt.timedelta(30)


@pytest.fixture(scope="module")
def ledger(spark, small):
    return jobs.staged_subscription_events(spark, small)


# Made-up members: a cancel on the first day, a cancel when a period would begin, a second signup with another
# price, a cancel before the signup, a late start, and a cancel without any signup.
ODD_MEMBERS = [
    event(1, 1, day(2024, 1, 31), "signup"), event(2, 1, day(2024, 1, 31), "cancel"),
    event(3, 2, day(2024, 1, 31), "signup"), event(4, 2, day(2024, 3, 1), "cancel"),
    event(5, 3, day(2024, 5, 5), "signup"), event(6, 3, day(2024, 6, 5), "signup"),
    event(7, 4, day(2024, 2, 2), "cancel"), event(8, 4, day(2024, 2, 9), "signup"),
    event(9, 5, day(2025, 12, 31), "signup"), event(10, 6, day(2024, 4, 4), "cancel"),
]


@pytest.mark.parametrize("source", ["small", "odd members", "none"])
def test_fees_are_recognised_day_by_day(spark, ledger, source):
    events = ledger if source == "small" else events_df(spark, ODD_MEMBERS if source == "odd members" else [])
    billed, recognised = defaultdict(Fraction), defaultdict(Fraction)
    in_calendar = [e for e in events.collect() if dt.date(2024, 1, 1) <= e.event_date <= LAST_DAY]
    for _, d, b, r in fee_days(members_of(in_calendar)):
        billed[month(d)] += b
        recognised[month(d)] += r
    deferred = Fraction(0)
    expected = []
    for m in MONTHS:
        deferred += billed[m] - recognised[m]
        expected.append((m, cents(billed[m]), cents(recognised[m]), cents(deferred)))
    assert [tuple(r) for r in fees.membership_revenue_recognition(events).collect()] == expected


def test_lifetime_value_adds_up_profit_and_fees(spark, small, ledger):
    orders = jobs.staged_orders(spark, small)
    first, profit = {}, defaultdict(Decimal)
    for o in orders.collect():
        if o.customer_id != 3000000000100:
            key = (o.order_date, o.order_id, o.product_id, o.channel_id)
            first[o.customer_id] = min(first.get(o.customer_id, key), key)
            profit[o.customer_id, month(o.order_date)] += cents(o.quantity * o.unit_price) - cents(o.quantity * o.unit_cost)
    group = {c: (month(k[0]), k[3]) for c, k in first.items() if dt.date(2024, 1, 1) <= k[0] <= LAST_DAY}
    size, money, paid = defaultdict(int), defaultdict(Decimal), defaultdict(Fraction)
    for g in group.values():
        size[g] += 1
    for (c, m), p in profit.items():
        if c in group:
            money[group[c], m] += p
    events = [e for e in ledger.collect() if dt.date(2024, 1, 1) <= e.event_date <= LAST_DAY]
    for c, d, b, _ in fee_days(members_of(events)):
        if c in group:
            paid[group[c], month(d)] += b
    expected = set()
    for g, n in size.items():
        for m in MONTHS:
            if m >= g[0]:
                hardware = sum((v for (h, at), v in money.items() if h == g and at <= m), Decimal(0))
                fee = cents(sum((v for (h, at), v in paid.items() if h == g and at <= m), Fraction(0)))
                expected.add((*g, m, n, hardware, fee, cents(Fraction(hardware + fee) / n)))
    got = fees.customer_lifetime_value(orders, ledger).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_runoff_follows_the_observed_churn(spark, ledger):
    hazard = churn_hazard_by_tenure(ledger)
    at_risk, cancels = defaultdict(int), defaultdict(int)

    def band(t):
        return t if t < 4 else 4 if t <= 6 else 7

    for h in hazard.collect():
        at_risk[band(h.tenure_period)] += h.at_risk
        cancels[band(h.tenure_period)] += h.cancels
    assumed = {1: 0.12, 2: 0.08, 3: 0.06, 4: 0.04, 7: 0.02}
    expected = [0.0] * 12
    for start, stop, _ in members_of(ledger.collect()).values():
        if start <= LAST_DAY and (stop is None or stop > LAST_DAY):
            stays, tenure = 1.0, 1 + (LAST_DAY - start).days // 30
            for ahead in range(12):
                b = band(tenure + ahead)
                stays *= 1 - (cancels[b] / at_risk[b] if at_risk[b] else assumed[b])
                expected[ahead] += stays
    got = fees.membership_runoff_forecast(spark, ledger, hazard).collect()
    assert [r.periods_ahead for r in got] == list(range(1, 13))
    assert [r.members_expected for r in got] == pytest.approx(expected)
    assert [r.mrr_expected for r in got] == pytest.approx([5.99 * e for e in expected])
    nobody = events_df(spark, [])
    empty = fees.membership_runoff_forecast(spark, nobody, churn_hazard_by_tenure(nobody)).collect()
    assert [r.members_expected for r in empty] == [0.0] * 12


def test_margin_bridge_explains_the_change(spark, small):
    lines = marts.monthly_lines(jobs.staged_orders(spark, small))
    per, totals = defaultdict(lambda: [0.0, 0.0, 0.0]), defaultdict(lambda: [0.0, 0.0])
    for line in lines.collect():
        for i, v in enumerate((line.revenue, line.cogs, line.quantity)):
            per[line.month_start, line.product_id][i] += float(v)
            if i < 2:
                totals[line.month_start][i] += float(v)
    months = sorted(totals)
    expected = {}
    for m0, m1 in zip(months, months[1:]):
        (t0, k0), (t1, k1) = totals[m0], totals[m1]
        for p in {p for m, p in list(per) if m in (m0, m1)}:
            r0, c0, q0 = per.get((m0, p), (0, 0, 0))
            r1, c1, q1 = per.get((m1, p), (0, 0, 0))
            price = 100 * c0 * (r1 / r0 - q1 / q0) / t1 if r0 and q0 else 0
            cost = 100 * (c0 * q1 / q0 - c1) / t1 if r0 and q0 else 0
            total = 100 * ((r1 - c1) / t1 - (r0 - c0) / t0 - (t0 - k0) / t0 * (r1 / t1 - r0 / t0))
            expected[m1, p] = [price, cost, total - price - cost, total]
    got = {(r.month_start, r.product_id): list(r)[2:] for r in margin.margin_bridge(lines).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k], abs=1e-4) for k in got)


def test_margin_bridge_without_revenue_has_no_figures(spark):
    # Made-up months: the second one gives everything away.
    lines = marts.monthly_lines(orders_df(spark, [
        order(1, 1, "10.00", "4.00"), order(2, 1, "0.00", "4.00", when=day(2024, 3, 3))]).drop("ingested_at", "source_file"))
    assert [tuple(r) for r in margin.margin_bridge(lines).collect()] == [(day(2024, 3, 1), 101, None, None, None, None)]


def test_warranty_reserve(spark):
    # Made-up sales: ten old units of 101 with claims, three open ones; 102 has only open units, 103 only old ones.
    orders = orders_df(spark, [
        order(1, 10, "5.00", when=day(2025, 3, 1)),
        order(2, 2, "5.00", when=day(2025, 12, 31)), order(3, 1, "5.00", when=day(2025, 12, 1)),
        order(4, 1, "5.00", when=day(2025, 12, 30), product=102), order(5, 1, "5.00", when=day(2025, 1, 1), product=103),
    ]).drop("ingested_at", "source_file")
    claims = claims_df(spark, [
        claim(1, 1, day(2025, 3, 1), cost="7.00"),  # on the day of sale: no unit has it ahead
        claim(2, 1, day(2025, 3, 11), cost="20.00"), claim(3, 1, day(2025, 4, 15), cost="30.00"),
        claim(4, 1, day(2025, 4, 16), cost="1000.00"),  # after the window
        claim(5, 1, day(2025, 3, 5), kind="return", cost="500.00"),
        claim(6, 2, day(2025, 12, 31), cost="900.00"),  # on a unit still open
        claim(7, 99, day(2025, 3, 5), cost="800.00"),  # of an unknown order
    ])
    got = {r.product_id: (r.open_units, r.reserve) for r in warranty.warranty_reserve(orders, claims).collect()}
    assert got == {101: (3, pytest.approx(2 * 5.0 + 1 * 3.0)), 102: (1, None), 103: (0, 0.0)}


def test_controls_history(spark):
    schema = "build_id long, control_name string, severity string, failures long, reported_at timestamp_ntz"
    a, b, c = stamp(2024, 1, 1), stamp(2024, 1, 2), stamp(2024, 1, 3)
    # Made-up reports with repeats, a control reported twice and one that could not run.
    reports = [
        (1, "x", "warn", 5, a), (1, "x", "warn", 5, a), (1, "x", "warn", 2, stamp(2023, 12, 31)),
        (2, "x", "warn", None, b), (3, "x", "warn", 0, c), (3, "x", "error", None, c), (3, "X", "error", 1, c),
        (4, "x", "warn", 3, stamp(2024, 1, 4)), (4, "x", "error", 3, stamp(2024, 1, 4)),
    ]
    got = {tuple(r) for r in controls_history(spark.createDataFrame(reports, schema)).collect()}
    assert got == {
        (1, "x", a, "warn", 5, "warn", None, None), (2, "x", b, "warn", None, None, 5, None),
        (3, "x", c, "warn", 0, "pass", 5, -5), (3, "X", c, "error", 1, "error", None, None),
        (4, "x", stamp(2024, 1, 4), "error", 3, "error", 0, 3),
    }
