"""The revision log on made-up rows, run by run."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from oracle import assert_same, duck
from rows import claim, claims_df, event, events_df, order, orders_df, stamp

from kpiforge.operators import revisions
from kpiforge.plans import jobs

day = dt.date


def rows(spark):
    # Made-up rows: order 1 lands three times, once after its day was applied; order 2 lands a month late.
    orders = orders_df(spark, [
        order(1, 1, "10.00", "4.00"), order(1, 1, "10.00", "4.00", ingested=stamp(2024, 1, 15, 20), source="b"),
        order(1, 1, "10.00", "4.00", ingested=stamp(2024, 3, 1), source="c"),
        order(2, 2, "5.00", "1.00", ingested=stamp(2024, 2, 20)), order(3, 1, "7.00", when=day(2024, 2, 2)), order(4, 1, "9.00", when=day(2026, 1, 2)),
    ])
    events = events_df(spark, [event(1, 1, day(2024, 1, 15), "signup")] * 2 + [event(2, 1, day(2024, 2, 20), "cancel"), event(3, 1, day(2024, 2, 21), "Cancel")])
    claims = claims_df(spark, [claim(1, 1, day(2024, 2, 25)), claim(2, 1, day(2024, 2, 25), "return")])
    return orders, events, claims


EXPECTED = [
    (day(2024, 1, 1), day(2024, 1, 15), 1, D("10.00"), D("4.00"), 1, 1, 0, 0),
    (day(2024, 1, 1), day(2024, 2, 20), 2, D("20.00"), D("6.00"), 3, 1, 0, 0),
    (day(2024, 2, 1), day(2024, 2, 2), 1, D("7.00"), D("0.00"), 1, 0, 0, 0),
    (day(2024, 2, 1), day(2024, 2, 20), 2, D("7.00"), D("0.00"), 1, 0, 1, 0),
    (day(2024, 2, 1), day(2024, 2, 25), 3, D("7.00"), D("0.00"), 1, 0, 1, 1),
]


@pytest.mark.parametrize("days", [[None], [day(2024, 1, 20), day(2024, 2, 2), day(2024, 2, 20), None, None]])
def test_runs_add_up_to_the_same_log(spark, tmp_path, days):
    for until in days:
        revisions.apply_landed_days(str(tmp_path), *rows(spark), until)
    assert [tuple(r) for r in revisions.revision_log(spark, str(tmp_path)).collect()] == EXPECTED


def test_a_run_cut_short_is_repeated_and_untouched_months_stay(spark, tmp_path, monkeypatch):
    path = str(tmp_path)
    revisions.apply_landed_days(path, *rows(spark), day(2024, 2, 2))

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(revisions, "append_row", stop)
        with pytest.raises(OSError):
            revisions.apply_landed_days(path, *rows(spark), day(2024, 2, 25))
    assert revisions.revision_log(spark, path).count() == 2
    revisions.apply_landed_days(path, *rows(spark))
    assert [tuple(r) for r in revisions.revision_log(spark, path).collect()] == EXPECTED
    assert revisions.revision_log(spark, str(tmp_path / "new")).count() == 0


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_log_equals_sql_over_all_rows(spark, tables, request):
    folder = request.getfixturevalue(tables)
    assert_same(jobs.kpi_revision_log(spark, folder), duck(folder), revisions.KPI_REVISION_LOG_SQL)
