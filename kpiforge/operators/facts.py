"""Facts: one row per staged order line, ledger event or claim.

Facts keep every staged row. The calendar key is computed in place (NULL
outside the calendar) instead of joining the calendar, and the customer key
comes from a one-row-per-customer frame, so no join can fan a fact out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.functions import sqltext as _q
from kpiforge.functions.calendar import CALENDAR_END, CALENDAR_START, date_key
from kpiforge.functions.money import line_amount
from kpiforge.operators.history import earliest_versions, surrogate_key
from kpiforge.operators.joins import join_salting_hot_keys
from kpiforge.operators.scd2 import gathered


def attach_date_key(
    df: DataFrame, date_col: str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Add ``date_id``; days outside the calendar keep their row with a NULL key."""
    return df.withColumn("date_id", date_key(F.col(date_col), start, end))


def attach_earliest_version(
    df: DataFrame, history: DataFrame, key: str = "customer_id", probe: DataFrame | None = None
) -> DataFrame:
    """Add ``customer_sk`` of each customer's first version; unknown customers get NULL.

    The history is reduced to one row per customer before the left join, so
    no fact row can be multiplied. Customers holding a large share of the
    fact rows are found on ``probe`` (default: the fact) and their rows are
    spread over many join tasks (:func:`join_salting_hot_keys`).
    """
    first = earliest_versions(history).select(F.col("customer_id").alias(key), F.col("valid_from").alias("_first_from"))
    joined = join_salting_hot_keys(df, first, key, "left", probe=probe)
    version = F.when(F.col("_first_from").isNotNull(), surrogate_key(F.col(key), F.col("_first_from")))
    return joined.withColumn("customer_sk", version).drop("_first_from")


def attach_version_as_of(
    df: DataFrame, history: DataFrame, time_col: str, key: str = "customer_id", tasks: int = 1
) -> DataFrame:
    """Add the version whose half-open range covers ``time_col`` (a date or stamp).

    A day counts from 00:00:00. The range join runs on the distinct
    ``(key, time)`` pairs only: it is an equi-join on the customer with a
    range condition on top, so it never compares versions of different
    customers. Versions never overlap, so each pair matches at most one
    version; the result is joined back to the rows on the pair, which spreads
    a customer holding many rows over its distinct days. Rows with no
    covering version keep NULL version columns.

    With ``tasks`` above 1, the pairs' versions are joined back in that many tasks, whatever the size of
    their rows. ``df`` isn't moved for it if it is partitioned by key and time into as many.
    """
    pairs = df.select(F.col(key).alias("_k"), F.col(time_col).alias("_t")).distinct()
    matched = _versions_at(pairs, history)
    if tasks > 1:
        matched = gathered(matched, "_k", "_t", tasks=tasks)
    # No version covers a missing customer or time, so such rows needn't find their pair.
    cond = [F.col(key) == F.col("_k"), F.col(time_col) == F.col("_t")]
    return df.join(matched, cond, "left").drop("_k", "_t")


def _versions_at(pairs: DataFrame, history: DataFrame) -> DataFrame:
    """For distinct ``(_k, _t)`` pairs, the version of customer ``_k`` covering time ``_t``."""
    h = history.select(
        F.col("customer_id").alias("_v_customer"),
        F.col("customer_sk").alias("customer_sk"),
        F.col("geo_id").alias("version_geo_id"),
        F.col("acquisition_channel_id").alias("version_channel_id"),
        F.col("valid_from").alias("version_valid_from"),
        F.col("valid_to").alias("_v_to"),
    )
    at = F.col("_t").cast("timestamp_ntz")
    cond = (
        (F.col("_k") == F.col("_v_customer"))
        & (F.col("version_valid_from") <= at)
        & (F.col("_v_to").isNull() | (at < F.col("_v_to")))
    )
    return pairs.join(h, cond, "left").drop("_v_customer", "_v_to")


def fct_orders(
    staged_orders: DataFrame, history: DataFrame, keep: tuple[str, ...] = (), probe: DataFrame | None = None
) -> DataFrame:
    """Order fact: calendar key, earliest customer version and per-line money.

    ``revenue = round(quantity * unit_price, 2)`` and
    ``cogs = round(quantity * unit_cost, 2)``; the price is already net of
    discount, so ``discount_amount`` is carried along and never subtracted.
    Columns named in ``keep`` (such as a storage partition) ride along last;
    ``probe`` is where hot customers are counted (see :func:`attach_earliest_version`).
    """
    with_keys = attach_earliest_version(attach_date_key(staged_orders, "order_date"), history, probe=probe)
    return with_keys.select(
        "order_id",
        "date_id",
        "customer_sk",
        "product_id",
        "geo_id",
        "channel_id",
        "quantity",
        "unit_price",
        "unit_cost",
        "discount_amount",
        line_amount("quantity", "unit_price").alias("revenue"),
        line_amount("quantity", "unit_cost").alias("cogs"),
        *keep,
    )


def fct_subscription_events(
    staged_events: DataFrame, history: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Subscription fact: calendar key and the member's earliest version key."""
    with_keys = attach_earliest_version(attach_date_key(staged_events, "event_date"), history, probe=probe)
    return with_keys.select("event_id", "date_id", "customer_sk", "event_type", "plan_price", "mrr_delta")


def fct_returns_warranty(claims: DataFrame) -> DataFrame:
    """Claims fact: calendar key only; claims naming an unknown order stay."""
    return attach_date_key(claims, "claim_date").select(
        "claim_id", "order_id", "date_id", "claim_type", "resolution", "cost_to_company"
    )


def order_lines_in_calendar(
    staged_orders: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Staged lines dated inside the calendar, with ``revenue`` and ``cogs`` per line."""
    return staged_orders.filter(F.col("order_date").between(F.lit(start), F.lit(end))).withColumns(
        {
            "revenue": line_amount("quantity", "unit_price"),
            "cogs": line_amount("quantity", "unit_cost"),
        }
    )


# Plain-SQL restatements of the facts over the raw tables.
_DATE_ID = (
    "CASE WHEN {d} BETWEEN " + _q.CAL_START + " AND " + _q.CAL_END
    + " THEN CAST(strftime({d}, '%Y%m%d') AS INTEGER) END"
)
_FIRST_VERSION = "first_version AS (SELECT customer_id, arg_min(customer_sk, valid_from) AS customer_sk FROM history GROUP BY 1)"

ORDERS_FACT_SQL = f"""
WITH {_q.STAGED_ORDERS}, {_q.HISTORY}, {_FIRST_VERSION}
SELECT s.order_id, {_DATE_ID.format(d="s.order_date")} AS date_id, f.customer_sk, s.product_id, s.geo_id,
       s.channel_id, s.quantity, s.unit_price, s.unit_cost, s.discount_amount,
       CAST(round(s.quantity * s.unit_price, 2) AS DECIMAL(18,2)) AS revenue,
       CAST(round(s.quantity * s.unit_cost, 2) AS DECIMAL(18,2)) AS cogs
FROM staged s LEFT JOIN first_version f ON f.customer_id = s.customer_id
"""

SUBSCRIPTION_EVENTS_FACT_SQL = f"""
WITH {_q.STAGED_EVENTS}, {_q.HISTORY}, {_FIRST_VERSION}
SELECT e.event_id, {_DATE_ID.format(d="e.event_date")} AS date_id, f.customer_sk, e.event_type, e.plan_price,
       e.mrr_delta
FROM events e LEFT JOIN first_version f ON f.customer_id = e.customer_id
"""

CLAIMS_FACT_SQL = f"""
SELECT claim_id, order_id, {_DATE_ID.format(d="claim_date")} AS date_id, claim_type, resolution, cost_to_company
FROM claims
"""

ORDERS_WITH_CUSTOMER_VERSION_AS_OF_SQL = f"""
WITH {_q.STAGED_ORDERS}, {_q.HISTORY}
SELECT s.order_id, s.customer_id, s.order_date, h.valid_from AS version_valid_from,
       h.geo_id AS version_geo_id, h.customer_sk
FROM staged s LEFT JOIN history h
  ON h.customer_id = s.customer_id
 AND h.valid_from <= CAST(s.order_date AS TIMESTAMP)
 AND (h.valid_to IS NULL OR CAST(s.order_date AS TIMESTAMP) < h.valid_to)
"""

REVENUE_BY_CUSTOMER_GEO_AT_ORDER_SQL = f"""
WITH {_q.STAGED_ORDERS}, {_q.LINES}, {_q.HISTORY}
SELECT l.month_start, h.geo_id AS version_geo_id, CAST(sum(l.revenue) AS DECIMAL(18,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS lines
FROM lines l LEFT JOIN history h
  ON h.customer_id = l.customer_id
 AND h.valid_from <= CAST(l.order_date AS TIMESTAMP)
 AND (h.valid_to IS NULL OR CAST(l.order_date AS TIMESTAMP) < h.valid_to)
GROUP BY 1, 2
"""

REVENUE_BY_ACQUISITION_CHANNEL_AT_ORDER_SQL = f"""
WITH {_q.STAGED_ORDERS}, {_q.LINES}, {_q.HISTORY}
SELECT l.month_start, h.acquisition_channel_id AS version_channel_id,
       CAST(sum(l.revenue) AS DECIMAL(18,2)) AS revenue, CAST(count(*) AS BIGINT) AS lines
FROM lines l LEFT JOIN history h
  ON h.customer_id = l.customer_id
 AND h.valid_from <= CAST(l.order_date AS TIMESTAMP)
 AND (h.valid_to IS NULL OR CAST(l.order_date AS TIMESTAMP) < h.valid_to)
GROUP BY 1, 2
"""
