"""Incremental fact refresh ends equal to a full rebuild and rewrites only touched months."""

from __future__ import annotations

import datetime as dt
import os
import re

from kpiforge.operators.facts import fct_orders
from kpiforge.operators.history import history_from_extracts
from kpiforge.operators.landing import build_agreement, build_orders_fact, new_lines, read_orders_fact, refresh_orders_fact
from kpiforge.operators.staging import stage_orders
from kpiforge.sources.tables import read_source
from rows import D, day, order, orders_df, stamp


def test_refresh_equals_full_rebuild_and_is_repeatable(spark, small, tmp_path):
    raw = read_source(spark, small, "order_lines")
    history = history_from_extracts(read_source(spark, small, "customer_extracts"))
    path = str(tmp_path / "fact")
    cutoff = dt.datetime(2025, 10, 1)
    build_orders_fact(raw, history, path, cutoff)
    before = {p for p in os.listdir(path) if p.startswith("order_month=")}
    months_before = {p: sorted(os.listdir(os.path.join(path, p))) for p in before}
    touched = refresh_orders_fact(spark, raw, history, path, cutoff, "refresh1").collect()
    full = fct_orders(stage_orders(raw), history)
    stored = read_orders_fact(spark, path)
    assert stored.exceptAll(full).count() == 0 and full.exceptAll(stored).count() == 0
    touched_months = {f"order_month={r.month_start.isoformat()}" for r in touched}
    for p in before - touched_months:
        assert sorted(os.listdir(os.path.join(path, p))) == months_before[p]
    refresh_orders_fact(spark, raw, history, path, cutoff, "refresh1").collect()
    again = read_orders_fact(spark, path)
    assert again.count() == full.count()


def test_refresh_reads_only_late_rows_and_touched_months(spark, scratch):
    # Made-up order lines: orders 1 and 5 land again later, order 4 lands late twice.
    cutoff = stamp(2024, 3, 1)
    early = [order(1, 1, "10.00"), order(2, 2, "5.00", when=day(2024, 2, 3)), order(5, 1, "7.00", when=day(2024, 2, 4), geo=None)]
    late = [
        order(1, 1, "10.00", ingested=stamp(2024, 3, 2), source="f2"),
        order(1, 3, "10.00", ingested=stamp(2024, 3, 2), source="f2"),
        order(5, 1, "7.00", when=day(2024, 2, 4), geo=None, ingested=stamp(2024, 3, 2), source="f2"),
        order(4, 1, "2.50", when=day(2024, 3, 1), ingested=stamp(2024, 3, 1)),
        order(4, 1, "2.50", when=day(2024, 3, 1), ingested=stamp(2024, 3, 5)),
    ]
    raw_path, path = scratch + "/raw", scratch + "/fact"
    orders_df(spark, early + late).write.parquet(raw_path)
    raw = spark.read.parquet(raw_path)
    history = spark.createDataFrame([], "customer_sk string, customer_id long, geo_id int, acquisition_channel_id int, valid_from timestamp_ntz, valid_to timestamp_ntz")
    build_orders_fact(raw, history, path, cutoff)
    found = refresh_orders_fact(spark, raw, history, path, cutoff, "march").collect()
    assert [tuple(r) for r in found] == [(day(2024, 1, 1), 1, D("30.00")), (day(2024, 3, 1), 1, D("2.50"))]
    stored = read_orders_fact(spark, path)
    assert stored.exceptAll(fct_orders(stage_orders(raw), history)).count() == 0 and stored.count() == 5
    plan = new_lines(spark, raw, path, cutoff, "april")._jdf.queryExecution().executedPlan().toString()
    assert raw_path not in plan
    assert re.search(r"PartitionFilters: \[.*order_month#\d+ IN", plan)


def test_builds_disagree_where_lines_landed_after_the_cutoff(spark):
    late = stamp(2024, 6, 1)
    rows = [
        order(1, 1, "10.00"), order(1, 1, "10.00", ingested=late),  # the copy changes nothing
        order(2, 1, "5.00", when=day(2024, 2, 3)), order(3, 2, "4.00", when=day(2024, 2, 9), ingested=late),
        order(4, 1, "3.00", when=day(2024, 3, 9), ingested=late),
        order(5, 1, "8.00", when=day(2024, 4, 1)), order(6, 3, "0.00", when=day(2024, 4, 2), ingested=late),  # only units differ
    ]
    found = [tuple(r) for r in build_agreement(orders_df(spark, rows), stamp(2024, 5, 1)).collect()]
    assert found == [
        (day(2024, 2, 1), "differs", D("13.00"), D("5.00")),
        (day(2024, 3, 1), "missing_right", D("3.00"), None),
        (day(2024, 4, 1), "differs", D("8.00"), D("8.00")),
    ]
