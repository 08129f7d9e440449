"""Membership in two times: what held on a day, and what was believed about that day.

A ledger entry says since when a state holds (``event_date``), and lands some days or weeks later.
Until it lands, reports rightly show the state before it. The history here keeps both times: each row
says that members were in a state from ``valid_from`` until ``valid_to``, as believed from ``known_from``
until ``known_to``. Ends are excluded; NULL means that there is none. For any day and any day of looking,
at most one row of a member applies.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.functions import sqltext as _q
from kpiforge.functions.calendar import CALENDAR_END, CALENDAR_START

TIMES = ("valid_from", "valid_to", "known_from", "known_to")
BATCH_ROWS = 10_000


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Periods of both times from each member's entries, which come in the order of landing."""
    out: list[tuple] = []
    member = None
    days: list[int] = []  # valid days in order; each holds until the next
    at: dict[int, list] = {}  # day -> [rank of the deciding entry, state, known from]

    def period(i: int, known_to: int | None) -> None:
        _, state, known_from = at[days[i]]
        if known_from != known_to:
            out.append((member, state, days[i], days[i + 1] if i + 1 < len(days) else None, known_from, known_to))

    def flush() -> pa.RecordBatch:
        columns = zip(*out, strict=True) if out else [[]] * 6
        types = [pa.int64(), pa.bool_(), *[pa.int32()] * 4]
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["customer_id", "is_member", *TIMES])
        out.clear()
        return batch

    for batch in batches:
        for customer, landed, day, event_id, state in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if customer != member:
                for i in range(len(days)):
                    period(i, None)
                member, days, at = customer, [], {}
            rank, i = (event_id, state), bisect_left(days, day)
            if day in at:
                # Of entries for one day the one with the greatest id decides.
                if rank > at[day][0]:
                    if state != at[day][1]:
                        period(i, landed)
                        at[day][1:] = state, landed
                    at[day][0] = rank
            else:
                if i:  # the state before now ends earlier
                    period(i - 1, landed)
                    at[days[i - 1]][2] = landed
                days.insert(i, day)
                at[day] = [rank, state, landed]
            if len(out) >= BATCH_ROWS:
                yield flush()
    for i in range(len(days)):
        period(i, None)
    yield flush()


def membership_in_two_times(events: DataFrame) -> DataFrame:
    """``customer_id, is_member, valid_from, valid_to, known_from, known_to`` from the raw ledger.

    Only signups and cancels count, and only with a customer, a date and a landing stamp. A repeated
    entry counts from its first landing. Each task handles whole members, one after the other; of a
    member's entries only one per day and day of landing gets there, so none is ever large.
    """
    state = F.when(F.col("event_type") == "signup", True).when(F.col("event_type") == "cancel", False)
    entries = events.select(
        "customer_id",
        F.unix_date(F.to_date("ingested_at")).alias("landed"),
        F.unix_date("event_date").alias("day"),
        F.struct(F.coalesce("event_id", F.lit(-(2**63))).alias("event_id"), state.alias("is_member")).alias("entry"),
    ).where("customer_id IS NOT NULL AND landed IS NOT NULL AND day IS NOT NULL AND entry.is_member IS NOT NULL")
    deciding = entries.groupBy("customer_id", "landed", "day").agg(F.max("entry").alias("entry"))
    in_order = deciding.select("customer_id", "landed", "day", "entry.*").repartition("customer_id").sortWithinPartitions("customer_id", "landed", "day")
    periods = in_order.mapInArrow(_split, "customer_id long, is_member boolean, " + ", ".join(f"{t} int" for t in TIMES))
    return periods.withColumns({t: F.date_from_unix_date(t) for t in TIMES})


def believed(history: DataFrame, about: dt.date, on: dt.date) -> DataFrame:
    """``customer_id, is_member`` on day ``about``, as believed at the end of day ``on``."""
    def covers(start: str, day: dt.date, end: str):
        return (F.col(start) <= F.lit(day)) & (F.col(end).isNull() | (F.lit(day) < F.col(end)))

    return history.where(covers("valid_from", about, "valid_to") & covers("known_from", on, "known_to")).select("customer_id", "is_member")


def members_as_believed(history: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Members on the last day of each month: ``month_start, members_at_close, members_now``.

    ``members_at_close`` is what the ledger said that day, ``members_now`` what it says about that day
    today. Months without members in either view have no row.
    """
    last = F.least(F.coalesce(F.date_sub("valid_to", 1), F.lit(end)), F.lit(end))
    spans = history.where("is_member").withColumns({"first": F.trunc(F.greatest("valid_from", F.lit(start)), "month"), "last": last})
    months = spans.where("first <= last").withColumn("month_start", F.explode(F.expr("sequence(first, last, interval 1 month)")))
    close = F.last_day("month_start")
    months = months.where((F.col("valid_from") <= close) & (F.col("valid_to").isNull() | (close < F.col("valid_to"))))
    at_close = (F.col("known_from") <= close) & (F.col("known_to").isNull() | (close < F.col("known_to")))
    counts = months.groupBy("month_start").agg(F.count_if(at_close).alias("members_at_close"), F.count_if(F.col("known_to").isNull()).alias("members_now"))
    return counts.where("members_at_close + members_now > 0").orderBy("month_start")


# Plain-SQL restatement over the raw tables: every member looked up anew for every month.
MEMBERS_AS_BELIEVED_SQL = f"""
WITH m AS (
    SELECT CAST(month_start AS DATE) AS month_start, last_day(month_start) AS close
    FROM generate_series({_q.CAL_START}, {_q.CAL_END}, INTERVAL 1 MONTH) AS g(month_start)
),
e AS (
    SELECT customer_id, event_date, CAST(ingested_at AS DATE) AS landed, event_type = 'signup' AS is_member,
           (event_date, coalesce(event_id, -9223372036854775808), event_type = 'signup') AS rank
    FROM subscription_events
    WHERE event_type IN ('signup', 'cancel') AND customer_id IS NOT NULL AND event_date IS NOT NULL AND ingested_at IS NOT NULL
),
s AS (
    SELECT month_start, customer_id, arg_max(is_member, rank) FILTER (WHERE landed <= close) AS at_close, arg_max(is_member, rank) AS now
    FROM m JOIN e ON event_date <= close GROUP BY ALL
)
SELECT month_start, count(*) FILTER (WHERE at_close) AS members_at_close, count(*) FILTER (WHERE now) AS members_now
FROM s GROUP BY 1 HAVING count(*) FILTER (WHERE at_close OR now) > 0 ORDER BY 1
"""
