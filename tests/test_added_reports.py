"""Cross-checks of the added reports against the governed marts."""

from __future__ import annotations

from kpiforge.plans import jobs


def test_arr_bridge_closes_on_the_mart_arr(spark, small):
    bridge = {r.month_start: r for r in jobs.arr_bridge(spark, small).collect()}
    mart = {r.month_start: r for r in jobs.subscription_metrics_mart(spark, small).collect()}
    assert set(bridge) == set(mart)
    for month, row in bridge.items():
        assert row.closing_arr == mart[month].arr
        assert row.opening_arr + row.new_arr + row.churned_arr + row.other_arr == row.closing_arr


def test_channel_attribution_adds_up_to_total_revenue(spark, small):
    total = jobs.gross_margin_overall(spark, small).first().revenue
    rows = jobs.revenue_by_acquisition_channel_at_order(spark, small).collect()
    assert sum(r.revenue for r in rows) == total


def test_claim_lags_cover_every_claim_with_a_known_order(spark, small):
    lag = jobs.warranty_claim_lag(spark, small).collect()
    orphans = jobs.claims_order_relationship_check(spark, small).count()
    claims = jobs.claims_fact_build(spark, small).count()
    assert sum(r.claims for r in lag) == claims - orphans


def test_headline_counters_as_of_an_earlier_month(spark, small):
    import datetime as dt

    from kpiforge.operators.marts import headline_kpis, mart_revenue_summary, mart_subscription_metrics

    staged = jobs.staged_orders(spark, small)
    rev = mart_revenue_summary(staged)
    subs = mart_subscription_metrics(spark, jobs.staged_subscription_events(spark, small))
    row = headline_kpis(rev, subs, dt.date(2024, 6, 15)).first()
    months = [r for r in rev.collect() if r.month_start <= dt.date(2024, 6, 1)]
    assert row.as_of_month == max(r.month_start for r in months)
    assert row.revenue_to_date == sum(r.revenue for r in months)
    sub = {r.month_start: r for r in subs.collect()}[row.as_of_month]
    assert (row.arr, row.active_members) == (sub.arr, sub.active_subscribers_eom)
