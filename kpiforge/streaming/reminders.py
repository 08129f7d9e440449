"""Membership reminders from orders and the billing ledger as streams.

Orders and the billing ledger are one stream of landings, aggregated per buyer: the first order and the first
signup are kept in the query's state. Buyers whose reminder isn't due yet wait in a table by month, so each
batch finds those whose time has come without any further row of theirs, and never reads the buyers settled
before. Time is the landing time, so it goes on with whatever lands next.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kpiforge.functions.calendar import month_start, wall_clock
from kpiforge.operators.membership import MARKETPLACE_ACCOUNT
from kpiforge.sources.tables import read_if_exists
from kpiforge.streaming.jobs import EPOCH, _append_changes, _overwrite_partitions, _run

REMINDERS = "customer_id bigint, first_order_date date, due_at timestamp_ntz"
_SEEN = f"{REMINDERS}, signup timestamp_ntz, is_new boolean, landed timestamp_ntz"
_WAITING = f"{REMINDERS}, signup timestamp_ntz, due_month date, {EPOCH} bigint"


def landings(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Orders and ledger entries as ``customer_id, landed, order_date, signup``; ``signup`` is when one landed."""
    lines = orders.select(
        "customer_id", F.col("ingested_at").alias("landed"), "order_date", F.lit(None).cast("timestamp_ntz").alias("signup"))
    # Other ledger entries only let time pass.
    entries = events.select(
        "customer_id", F.col("ingested_at").alias("landed"), F.lit(None).cast("date").alias("order_date"),
        F.when(F.col("event_type") == "signup", F.col("ingested_at")).alias("signup"))
    return lines.unionByName(entries)


def _raise_when_due(path: str, days: int) -> Callable[[DataFrame, int], None]:
    """Batch function: raises each buyer's reminder once, ``days`` after the first order's day has ended."""

    def watch(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        # Stored first, since reading the batch twice would run its aggregation twice.
        _append_changes(f"{path}/_seen")(batch.select(
            "customer_id", F.col("first.order_date").alias("first_order_date"),
            F.greatest(F.date_add("first.order_date", days + 1).cast("timestamp_ntz"), "first.landed").alias("due_at"),
            "signup", (F.col("first.arrival") == F.col("arrival")).alias("is_new"), "landed"), epoch_id)
        seen = read_if_exists(spark, f"{path}/_seen/{EPOCH}={epoch_id}", _SEEN)
        if seen is None:
            return
        clock = read_if_exists(spark, f"{path}/_clock", f"until timestamp_ntz, {EPOCH} bigint")
        # A repeated batch starts from the same instant as the first time.
        before = None if clock is None else clock.filter(F.col(EPOCH) < epoch_id).agg(F.max("until")).first()[0]
        before = before or dt.datetime.min
        now = max(before, seen.agg(F.max("landed")).first()[0] or before)
        passed = (F.col("due_at") > wall_clock(before)) & (F.col("due_at") <= wall_clock(now))

        buyers = seen.filter(F.col("due_at").isNotNull() & (F.col("customer_id") != MARKETPLACE_ACCOUNT))
        # The others were settled by an earlier batch.
        buyers = buyers.filter(F.col("is_new") | (F.col("due_at") > wall_clock(before))).drop("is_new", "landed")
        due = buyers.filter(F.col("due_at") <= wall_clock(now))
        waiting = read_if_exists(spark, f"{path}/_waiting", _WAITING)
        if waiting is not None:
            months = F.col("due_month").between(F.lit(before.date().replace(day=1)), F.lit(now.date()))
            latest = waiting.filter(months & passed & (F.col(EPOCH) < epoch_id)).groupBy("customer_id").agg(
                F.max_by(F.struct("first_order_date", "due_at", "signup"), EPOCH).alias("last"))
            due = due.unionByName(latest.select("customer_id", "last.*").join(buyers, "customer_id", "left_anti"))
        raised = due.filter(F.col("signup").isNull() | (F.col("signup") > F.col("due_at"))).drop("signup")
        _append_changes(path)(raised, epoch_id)
        later = buyers.filter(F.col("due_at") > wall_clock(now)).withColumn("due_month", month_start("due_at"))
        _overwrite_partitions(later.withColumn(EPOCH, F.lit(epoch_id)), f"{path}/_waiting", ["due_month", EPOCH])
        _append_changes(f"{path}/_clock")(spark.range(1).select(wall_clock(now).alias("until")), epoch_id)

    return watch


def membership_reminders_stream(
    orders: DataFrame, events: DataFrame, reminders_path: str, checkpoint: str, days: int = 30, available_now: bool = True
) -> StreamingQuery:
    """Raise one reminder for each buyer without a signup ``days`` days after the first order.

    A reminder is due when the day after those days begins, or when the first order lands, if that is later. Files
    are expected in the order of landing: a buyer's first order is found in the first batch that has any.
    """
    arrived = landings(orders, events).withColumn("arrival", F.current_timestamp())
    is_order = F.col("order_date").isNotNull()
    buyers = arrived.groupBy("customer_id").agg(
        F.min(F.when(is_order, F.struct("arrival", "landed", "order_date"))).alias("first"),
        F.min("signup").alias("signup"), F.max("arrival").alias("arrival"), F.max("landed").alias("landed"))
    writer = buyers.writeStream.outputMode("update").foreachBatch(_raise_when_due(reminders_path, days))
    return _run(writer, orders.sparkSession, checkpoint, available_now)


def membership_reminders(spark: SparkSession, reminders_path: str) -> DataFrame:
    """The reminders raised so far."""
    raised = read_if_exists(spark, reminders_path, REMINDERS)
    return spark.createDataFrame([], REMINDERS) if raised is None else raised.select("customer_id", "first_order_date", "due_at")


# Plain-SQL restatement over the raw tables.
MEMBERSHIP_REMINDERS_SQL = f"""
WITH f AS (
    SELECT customer_id, min((ingested_at, order_date)) AS one FROM order_lines
    WHERE customer_id <> {MARKETPLACE_ACCOUNT} GROUP BY customer_id
),
d AS (
    SELECT customer_id, one[2] AS first_order_date, greatest(CAST(one[2] + 31 AS TIMESTAMP), one[1]) AS due_at FROM f
),
s AS (SELECT customer_id, min(ingested_at) AS signup FROM subscription_events WHERE event_type = 'signup' GROUP BY customer_id)
SELECT customer_id, first_order_date, due_at FROM d LEFT JOIN s USING (customer_id)
WHERE (signup IS NULL OR signup > due_at)
  AND due_at <= greatest((SELECT max(ingested_at) FROM order_lines), (SELECT max(ingested_at) FROM subscription_events))
"""
