"""Membership reminders against plain SQL, and over restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_same, duck
from rows import day, event, events_df, order, orders_df, stamp

from kpiforge.plans import jobs
from kpiforge.streaming.reminders import MEMBERSHIP_REMINDERS_SQL


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_reminders_equal_sql(spark, tables, request):
    folder = request.getfixturevalue(tables)
    assert_same(jobs.membership_reminder_stream(spark, folder), duck(folder), MEMBERSHIP_REMINDERS_SQL)


def test_each_reminder_is_raised_once_when_its_time_comes(spark, tmp_path):
    folder, state = str(tmp_path / "in"), str(tmp_path / "state")
    landed = lambda rows, name, part: rows.write.parquet(f"{folder}/{name}_{part}.parquet")
    found = lambda: sorted((r.customer_id, r.first_order_date, r.due_at) for r in jobs.membership_reminder_stream(spark, folder, state).collect())
    # Made-up buyers: 1 never signs up, 2 in time, 3 too late; 4's order lands when its 30 days are over.
    landed(orders_df(spark, [order(i, 1, "9.00", customer=i) for i in (1, 2, 3)] + [order(9, 1, "9.00", customer=3000000000100)]), "order_lines", 1)
    landed(events_df(spark, [event(1, 2, day(2024, 2, 1), "signup")]), "subscription_events", 1)
    assert found() == []
    # Only other customers' rows land, and time passes.
    landed(orders_df(spark, [order(5, 1, "9.00", customer=5, when=day(2024, 2, 20)), order(4, 1, "9.00", customer=4, when=day(2024, 1, 2), ingested=stamp(2024, 2, 19))]), "order_lines", 2)
    landed(events_df(spark, [event(2, 5, day(2024, 2, 21), "cancel")]), "subscription_events", 2)
    first = [(1, day(2024, 1, 15), stamp(2024, 2, 15)), (3, day(2024, 1, 15), stamp(2024, 2, 15)), (4, day(2024, 1, 2), stamp(2024, 2, 19))]
    assert found() == first
    landed(orders_df(spark, [order(6, 1, "9.00", customer=1, when=day(2024, 4, 1))]), "order_lines", 3)
    landed(events_df(spark, [event(3, 3, day(2024, 2, 25), "signup")]), "subscription_events", 3)
    assert found() == [*first, (5, day(2024, 2, 20), stamp(2024, 3, 22))]
    assert len(found()) == 4


def test_time_passes_with_the_marketplace_account_and_no_reminder_is_lost_between_batches(spark, tmp_path):
    folder, state = str(tmp_path / "in"), str(tmp_path / "state")
    # Made-up buyers: 1 is due exactly when the second batch ends, 2 lands at that very instant in the third.
    batches = [
        [order(1, 1, "9.00", customer=1, when=day(2024, 1, 1), ingested=stamp(2024, 1, 2))],
        [order(2, 1, "9.00", customer=3000000000100, when=day(2024, 2, 1), ingested=dt.datetime(2024, 2, 1))],
        [order(3, 1, "9.00", customer=2, when=day(2023, 12, 1), ingested=dt.datetime(2024, 2, 1))],
    ]
    found = []
    events_df(spark, [event(1, 9, day(2024, 1, 1), "cancel")]).write.parquet(f"{folder}/subscription_events_1.parquet")
    for part, rows in enumerate(batches, 1):
        orders_df(spark, rows).write.parquet(f"{folder}/order_lines_{part}.parquet")
        found.append(sorted(r.customer_id for r in jobs.membership_reminder_stream(spark, folder, state).collect()))
    assert found == [[], [1], [1, 2]]
