"""The two-time membership history against looking every entry up again."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from kpiforge.operators import two_times
from kpiforge.plans import jobs
from oracle import assert_same, duck
from rows import D, day, events_df, stamp

DAY0 = day(2024, 1, 1)


def invented_entries(seed: int) -> list[tuple]:
    """Made-up ledger entries that land late, repeat, share days and ids, or lack a value."""
    draw = random.Random(seed)
    rows = []
    for _ in range(160):
        when = DAY0 + dt.timedelta(draw.randrange(12))
        landed = stamp(2024, 1, 1, draw.randrange(24)) + dt.timedelta((when - DAY0).days + draw.choice([0, 0, 1, 4, 9]))
        kind = draw.choice(["signup", "cancel", "signup", "cancel", "Signup", None])
        entry = [draw.randrange(40), draw.randrange(9), when, kind, D("5.99"), D("0.00"), landed]
        if draw.random() < 0.1:
            entry[draw.choice([0, 1, 2, 6])] = None
        rows.append(tuple(entry))
    return rows + rows[:20]


def looked_up(rows: list[tuple], about: dt.date, on: dt.date) -> dict[int, bool]:
    latest: dict[int, tuple] = {}
    for event_id, customer, when, kind, _, _, landed in rows:
        if None in (customer, when, landed) or kind not in ("signup", "cancel") or when > about or landed.date() > on:
            continue
        latest[customer] = max(latest.get(customer, (DAY0 - dt.timedelta(1),)), (when, -1 if event_id is None else event_id, kind == "signup"))
    return {c: entry[2] for c, entry in latest.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_every_day_as_believed_on_every_day(spark, seed):
    rows = invented_entries(seed)
    history = [tuple(r) for r in two_times.membership_in_two_times(events_df(spark, rows)).collect()]
    for about in (DAY0 + dt.timedelta(i) for i in range(14)):
        for on in (DAY0 + dt.timedelta(i) for i in range(24)):
            found = [(c, s) for c, s, v, w, k, m in history if v <= about and (w is None or about < w) and k <= on and (m is None or on < m)]
            assert len(found) == len(dict(found)) and dict(found) == looked_up(rows, about, on)


def test_questions_about_a_late_cancel(spark):
    # Made-up entries: the cancel of 10 January lands on 3 February.
    rows = [(1, 7, day(2024, 1, 2), "signup", D("5.99"), D("5.99"), stamp(2024, 1, 2, 9)), (2, 7, day(2024, 1, 10), "cancel", D("5.99"), D("-5.99"), stamp(2024, 2, 3, 9))]
    history = two_times.membership_in_two_times(events_df(spark, rows))
    assert {tuple(r)[1:] for r in history.collect()} == {
        (True, day(2024, 1, 2), None, day(2024, 1, 2), day(2024, 2, 3)),
        (True, day(2024, 1, 2), day(2024, 1, 10), day(2024, 2, 3), None),
        (False, day(2024, 1, 10), None, day(2024, 2, 3), None),
    }
    ask = lambda about, on: [tuple(r) for r in two_times.believed(history, about, on).collect()]
    assert ask(day(2024, 1, 20), day(2024, 1, 31)) == [(7, True)]
    assert ask(day(2024, 1, 20), day(2024, 2, 3)) == [(7, False)]
    assert ask(day(2024, 1, 1), day(2024, 2, 3)) == []
    assert [tuple(r) for r in two_times.members_as_believed(history).collect()] == [(day(2024, 1, 1), 1, 0)]
    assert two_times.membership_in_two_times(events_df(spark, [])).count() == 0


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_members_at_month_end_equal_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(jobs.members_as_believed(spark, folder), duck(folder), two_times.MEMBERS_AS_BELIEVED_SQL)
