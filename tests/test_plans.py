"""Physical plans: no Python in the hot path, pruned scans, windows only after rollups."""

from __future__ import annotations

import re

import pytest

from kpiforge.plans import jobs

CHECKED = [
    "revenue_summary_mart",
    "subscription_metrics_mart",
    "warranty_rate_mart",
    "gross_margin_by_geography",
    "monthly_revenue_by_region",
    "orders_with_customer_version_as_of",
    "churn_hazard_by_tenure",
    "customers_from_orders",
    "defect_profile",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED)
def test_no_python_udf(spark, small, name):
    plan = plan_of(getattr(jobs, name)(spark, small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_control_scan_reads_only_needed_columns_with_pushed_filter(spark, small):
    plan = plan_of(jobs.orders_geo_not_null_check(spark, small))
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint" in plan
    assert "source_file" not in plan and "ingested_at" not in plan


def test_mart_window_runs_after_the_monthly_rollup(spark, small):
    plan = plan_of(jobs.revenue_summary_mart(spark, small))
    # The mart is read back from its stored table, whose plan is a plain scan.
    assert "FileScan parquet" in plan
    from kpiforge.operators.marts import mart_revenue_summary
    from kpiforge.operators.staging import stage_orders
    from kpiforge.sources.tables import read_source

    live = plan_of(mart_revenue_summary(stage_orders(read_source(spark, small, "order_lines"))))
    window_at = live.index("Window")
    agg_at = live.index("HashAggregate")
    assert window_at < agg_at  # printed top-down: the window sits above the aggregate


def test_history_rebuild_shuffles_extracts_once(spark, small):
    from kpiforge.operators.history import history_from_extracts
    from kpiforge.sources.tables import read_source

    plan = plan_of(history_from_extracts(read_source(spark, small, "customer_extracts")))
    assert plan.count("Exchange") == 1


def test_member_spans_join_sees_aggregated_rows_only(spark, small):
    from kpiforge.operators.membership import member_spans

    plan = plan_of(member_spans(jobs.staged_subscription_events(spark, small)))
    # Every join input is an aggregate (per member, or per member and day).
    assert "Window" not in plan
    assert plan.count("HashAggregate") >= 4


@pytest.fixture(scope="module")
def staged(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("staging"))
    jobs.raw_sources_load(spark, small, folder)
    return folder


@pytest.mark.parametrize("name", ["gross_margin_by_channel", "customers_from_orders", "subscriber_roll_forward_check", "orders_with_customer_version_as_of"])
def test_reports_read_tables_staged_once(spark, small, staged, name):
    report = getattr(jobs, name)
    once = report(spark, staged)
    # Removing repeats shuffles by all business columns: six of the ledger, ten of the lines.
    by_every_column = re.compile(r"hashpartitioning\((\w+#\d+L?, ){6}")
    assert by_every_column.search(plan_of(report(spark, small)))
    assert not by_every_column.search(plan_of(once))
    raw, again = (sorted(map(str, df.collect())) for df in (report(spark, small), once))
    assert raw == again


def test_stored_reports_take_staged_tables(spark, small, staged):
    for name in ("revenue_summary_mart", "headline_kpis", "orders_fact_build", "subscription_events_fact_build"):
        raw, once = (sorted(map(str, getattr(jobs, name)(spark, folder).collect())) for folder in (small, staged))
        assert raw == once


@pytest.mark.parametrize("name", ["orders_with_customer_version_as_of", "revenue_by_customer_geo_at_order", "revenue_by_acquisition_channel_at_order"])
def test_lines_of_a_large_table_keep_to_tasks_of_fixed_size(spark, small, name, monkeypatch):
    from kpiforge.operators import scd2

    report = getattr(jobs, name)
    expected = sorted(map(str, report(spark, small).collect()))
    monkeypatch.setattr(scd2, "ROWS_PER_TASK", 500)
    large = report(spark, small)
    plan = plan_of(large)
    # The lines are moved once, by customer and day; neither sums nor joins by day move them again.
    tasks = scd2.tasks_for(spark.read.parquet(f"{small}/order_lines.parquet"))
    assert tasks > 1 and re.search(rf"hashpartitioning\(customer_id#\d+L, order_date#\d+, {tasks}\), REPARTITION_BY_NUM", plan)
    assert not re.search(r"hashpartitioning\((\w+#\d+L?, ){6}", plan)
    assert sorted(map(str, large.collect())) == expected
