"""The governing rules of the KPI model, each on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from rows import claim, claims_df, event, events_df, extract, extracts_df, order, orders_df, stamp

from kpiforge.operators import controls as ctl
from kpiforge.operators.facts import attach_earliest_version, attach_version_as_of, fct_orders
from kpiforge.operators.history import history_from_extracts
from kpiforge.operators.margin import revenue_growth_calendar_true
from kpiforge.operators.marts import mart_revenue_summary, mart_subscription_metrics, mart_warranty_rate
from kpiforge.operators.quality import defect_profile
from kpiforge.operators.staging import stage_orders, stage_subscription_events

D = Decimal
day = dt.date


def test_repeats_collapse_on_whole_rows_only(spark):
    # Made-up order lines: an exact copy from another file, and one id with two quantities.
    raw = orders_df(spark, [
        order(1, 1, "10.00", source="a"), order(1, 1, "10.00", source="b", ingested=stamp(2024, 2, 1)),
        order(2, 1, "10.00"), order(2, 2, "10.00"),
    ])
    staged = stage_orders(raw)
    assert staged.count() == 3
    dup = ctl.check_unique(staged, "order_id").collect()
    assert [(r.order_id, r.n_rows) for r in dup] == [(2, 2)]


def test_zero_price_line_keeps_its_cost(spark):
    # Made-up line: one unit given away at cost 40, alone in its month.
    mart = mart_revenue_summary(stage_orders(orders_df(spark, [order(1, 1, "0.00", "40.00")]))).first()
    assert (mart.revenue, mart.cogs, mart.gross_profit, mart.gross_margin_pct) == (D("0.00"), D("40.00"), D("-40.00"), None)


def test_price_is_already_net_of_discount(spark):
    # Made-up line: two units at 90 after a 10 discount each.
    fact = fct_orders(stage_orders(orders_df(spark, [order(1, 2, "90.00", "30.00", discount="10.00")])),
                      history_from_extracts(extracts_df(spark, [extract(1, 1, 1, stamp(2024, 1, 1))])))
    row = fact.first()
    assert (row.revenue, row.cogs, row.discount_amount) == (D("180.00"), D("60.00"), D("10.00"))


def test_history_tracks_null_to_value_and_ignores_absence(spark):
    # Made-up extracts: channel NULL, 2, 2, then the customer is absent.
    rows = [
        extract(7, 1, None, stamp(2024, 4, 1, 2)),
        extract(7, 1, 2, stamp(2024, 7, 1, 2)),
        extract(7, 1, 2, stamp(2024, 10, 1, 2)),
        extract(8, 1, 1, stamp(2025, 1, 1, 2)),
    ]
    h = history_from_extracts(extracts_df(spark, rows)).filter("customer_id = 7").orderBy("valid_from").collect()
    assert [(r.acquisition_channel_id, r.valid_from, r.valid_to) for r in h] == [
        (None, stamp(2024, 4, 1, 2), stamp(2024, 7, 1, 2)),
        (2, stamp(2024, 7, 1, 2), None),
    ]


def test_history_geography_a_b_a_gives_three_versions(spark):
    # Made-up extracts: geography A, B, then A again.
    rows = [extract(5, 10, 1, stamp(2024, 4, 1)), extract(5, 11, 1, stamp(2024, 7, 1)), extract(5, 10, 1, stamp(2024, 10, 1))]
    h = history_from_extracts(extracts_df(spark, rows)).collect()
    assert sorted(r.geo_id for r in h) == [10, 10, 11]
    assert len({r.customer_sk for r in h}) == 3
    assert sum(r.is_current for r in h) == 1


def test_earliest_version_versus_version_as_of(spark):
    # Made-up history with two versions and orders at and before its boundaries.
    h = history_from_extracts(extracts_df(spark, [
        extract(3, 1, 1, stamp(2024, 4, 1)), extract(3, 2, 1, stamp(2024, 7, 1)),
    ]))
    lines = spark.createDataFrame(
        [(1, 3, day(2024, 7, 1)), (2, 3, day(2024, 1, 5))], "order_id long, customer_id long, order_date date"
    )
    sk = {r.valid_from: r.customer_sk for r in h.collect()}
    earliest = {r.order_id: r.customer_sk for r in attach_earliest_version(lines, h).collect()}
    as_of = {r.order_id: r.customer_sk for r in attach_version_as_of(lines, h, "order_date").collect()}
    assert earliest == {1: sk[stamp(2024, 4, 1)], 2: sk[stamp(2024, 4, 1)]}
    assert as_of == {1: sk[stamp(2024, 7, 1)], 2: None}


def test_version_keys_are_not_moved_to_the_facts(spark, capsys):
    # Made-up customer and order.
    h = history_from_extracts(extracts_df(spark, [extract(3, 1, 1, stamp(2024, 4, 1))]))
    lines = spark.createDataFrame([(1, 3), (2, 4)], "order_id long, customer_id long")
    found = attach_earliest_version(lines, h)
    found.explain()
    assert "min_by" not in capsys.readouterr().out
    assert {r.order_id: r.customer_sk for r in found.collect()} == {1: h.first().customer_sk, 2: None}


def test_warranty_rate_rounds_half_up_on_exact_decimals(spark):
    # Made-up month: 4,000 units and 23 warranty claims.
    lines = [order(i, 2, "10.00", when=day(2024, 3, 10)) for i in range(1, 2001)]
    claims = [claim(100 + i, i, day(2024, 3, 20)) for i in range(1, 24)]
    mart = mart_warranty_rate(stage_orders(orders_df(spark, lines)), claims_df(spark, claims)).first()
    assert (mart.units_sold, mart.warranty_claims, mart.warranty_rate_pct) == (4000, 23, 0.58)


def test_warranty_counts_orphans_but_not_returns_and_drops_months_without_sales(spark):
    # Made-up month: 10 units, a warranty claim, an orphan warranty claim, a return,
    # and a claim filed in a month without sales.
    lines = [order(1, 10, "10.00", when=day(2024, 3, 1))]
    claims = [
        claim(1, 1, day(2024, 3, 20)),
        claim(2, 999, day(2024, 3, 21)),
        claim(3, 1, day(2024, 3, 22), "return", "refunded"),
        claim(4, 1, day(2024, 5, 2)),
    ]
    rows = mart_warranty_rate(stage_orders(orders_df(spark, lines)), claims_df(spark, claims)).collect()
    assert [(r.month_start, r.warranty_claims, r.return_claims, r.warranty_rate_pct) for r in rows] == [
        (day(2024, 3, 1), 2, 1, 20.0)
    ]


def test_growth_compares_rows_unless_months_are_filled(spark):
    # Made-up revenue: 100 in January, nothing in February, 150 in March.
    lines = stage_orders(orders_df(spark, [order(1, 1, "100.00", when=day(2024, 1, 5)), order(2, 1, "150.00", when=day(2024, 3, 5))]))
    by_rows = {r.month_start: r.revenue_mom_pct for r in mart_revenue_summary(lines).collect()}
    assert by_rows[day(2024, 3, 1)] == 50.0
    from kpiforge.operators.marts import monthly_lines

    true = {r.month_start: r.revenue_mom_pct for r in revenue_growth_calendar_true(
        spark, monthly_lines(lines), dt.date(2024, 1, 1), dt.date(2025, 12, 31)).collect()}
    assert true[day(2024, 3, 1)] is None and true[day(2024, 2, 1)] == -100.0


def test_order_outside_calendar_keeps_row_and_fails_controls(spark):
    # Made-up order dated before the calendar.
    staged = stage_orders(orders_df(spark, [order(1, 1, "10.00", when=day(2023, 12, 31)), order(2, 1, "5.00")]))
    fact = fct_orders(staged, history_from_extracts(extracts_df(spark, [extract(1, 1, 1, stamp(2024, 1, 1))])))
    assert ctl.check_not_null(fact, "date_id").count() == 1
    gap = ctl.reconcile_totals(mart_revenue_summary(staged), fact, "revenue").collect()
    assert [(r.mart_total, r.fact_total, r.difference) for r in gap] == [(D("5.00"), D("15.00"), D("-10.00"))]


def test_churn_divides_by_opening_balance(spark):
    # Made-up ledger: four signups in January; one signup and one cancel in February.
    ev = [event(i, i, day(2024, 1, 10), "signup") for i in range(1, 5)]
    ev += [event(10, 10, day(2024, 2, 3), "signup"), event(11, 1, day(2024, 2, 20), "cancel")]
    mart = {r.month_start: r for r in mart_subscription_metrics(spark, events_df(spark, ev)).collect()}
    jan, feb, mar = mart[day(2024, 1, 1)], mart[day(2024, 2, 1)], mart[day(2024, 3, 1)]
    assert jan.churn_rate_pct is None and feb.churn_rate_pct == 25.0
    assert (feb.mrr, feb.arr) == (D("23.96"), D("287.52"))
    assert (mar.new_subscribers, mar.churned_subscribers, mar.active_subscribers_bom, mar.active_subscribers_eom) == (0, 0, 4, 4)
    assert len(mart) == 24


def test_reconcile_tolerance_is_strict_and_one_empty_side_fails(spark):
    def totals(*values):
        return spark.createDataFrame([(D(v),) for v in values], "revenue decimal(18,2)")

    empty = spark.createDataFrame([], "revenue decimal(18,2)")
    assert ctl.reconcile_totals(totals("100.01"), totals("100.00"), "revenue").count() == 0
    assert ctl.reconcile_totals(totals("100.02"), totals("100.00"), "revenue").count() == 1
    assert ctl.reconcile_totals(empty, totals("100.00"), "revenue").count() == 1
    assert ctl.reconcile_totals(empty, empty, "revenue").count() == 0


def test_a_doubled_fact_row_breaks_the_revenue_reconciliation(spark, small, monkeypatch):
    from kpiforge.plans import jobs

    assert jobs.revenue_reconciliation(spark, small).count() == 0
    fact = jobs.orders_fact_build(spark, small)
    row = fact.filter("revenue > 1").orderBy("order_id", "product_id").limit(1)
    monkeypatch.setattr(jobs, "orders_fact_build", lambda *_: fact.unionByName(row))
    gap = jobs.revenue_reconciliation(spark, small).collect()
    assert [-r.difference for r in gap] == [row.first().revenue]


def test_defects_are_counted_from_conflicting_extracts_too(spark):
    # Made-up rows with every defect; customer 1 has two different rows in its latest extract, customer 2 lost its channel.
    raw = orders_df(spark, [
        order(1, 1, "10.00"), order(1, 1, "10.00", source="b"), order(2, 0, "10.00", customer=2, geo=None),
        order(3, 1, "0.00", customer=9), order(4, 1, "10.00", customer=9),
    ])
    ledger = events_df(spark, [event(1, 1, day(2024, 1, 5), "signup")] * 2)
    extracts = extracts_df(spark, [
        extract(1, 1, None, stamp(2024, 4, 1)), extract(1, 2, 5, stamp(2024, 4, 1)),
        extract(2, 1, 3, stamp(2024, 4, 1)), extract(2, 1, None, stamp(2024, 7, 1)),
    ])
    claims = claims_df(spark, [claim(1, 1, day(2024, 2, 1)), claim(2, 77, day(2024, 2, 1))])
    report = defect_profile(raw, stage_orders(raw), ledger, stage_subscription_events(ledger), extracts, claims)
    assert {r.defect: (r.defects, r.denominator, r.rate) for r in report.collect()} == {
        "duplicate_order_rows": (1, 4, 0.25),
        "orders_missing_geo": (1, 4, 0.25),
        "orders_unknown_customer": (2, 4, 0.5),
        "orders_zero_qty_or_price": (2, 4, 0.5),
        "orphan_claims": (1, 2, 0.5),
        "customers_missing_channel": (1, 2, 0.5),
        "duplicate_event_rows": (1, 1, 1.0),
    }
