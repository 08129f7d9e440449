"""Landing-time analytics: what was known when, and incremental fact refresh.

Every order line carries its landing stamp (``ingested_at``). A staged line's
landing time is the earliest stamp among its copies, so a replayed copy that
lands later never makes an old line look new.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions import sqltext as _q
from kpiforge.functions.calendar import CALENDAR_END, CALENDAR_START, month_start, wall_clock
from kpiforge.functions.money import MONEY, line_amount
from kpiforge.operators.facts import fct_orders
from kpiforge.operators.marts import REVENUE_SUMMARY_MART_SQL, monthly_lines
from kpiforge.operators.periods import money_sum
from kpiforge.operators.staging import stage_orders, stage_orders_with_landing
from kpiforge.sources.tables import new_work_dir


def month_close_restatements(
    raw_orders: DataFrame, close_day: int = 5, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Per month: revenue known at close (00:00 on day ``close_day`` of the next month) against now."""
    lines = stage_orders_with_landing(raw_orders).filter(F.col("order_date").between(F.lit(start), F.lit(end)))
    lines = lines.withColumns(
        {"month_start": month_start("order_date"), "revenue": line_amount("quantity", "unit_price")}
    )
    close = F.date_add(F.add_months(F.col("month_start"), 1), close_day - 1).cast("timestamp_ntz")
    landed_in_time = F.col("first_ingested_at") < close
    per = lines.groupBy("month_start").agg(
        F.sum(F.when(landed_in_time, F.col("revenue")).otherwise(F.lit(0).cast(MONEY))).cast(MONEY).alias("revenue_at_close"),
        money_sum("revenue").alias("revenue_final"),
        F.count_if(~landed_in_time).alias("late_lines"),
    )
    return per.select(
        "month_start",
        "revenue_at_close",
        "revenue_final",
        (F.col("revenue_final") - F.col("revenue_at_close")).cast(MONEY).alias("restatement"),
        "late_lines",
    ).orderBy("month_start")


def build_agreement(raw_orders: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Compare the revenue mart over all rows with one built from rows landed before ``cutoff``.

    Lists every month missing on a side or differing in revenue, cogs or
    units (tolerance 0, NULL equals NULL); identical builds give no rows.
    Both marts come from one pass: a line belongs to the earlier build if its
    first copy had landed. The earlier build's lines are a part of all lines,
    so a month can only be missing on the right.
    """
    early = F.col("first_ingested_at") < wall_clock(cutoff)
    lines = monthly_lines(stage_orders_with_landing(raw_orders))
    sides = lines.withColumns({f"right_{name}": F.when(early, F.col(name)) for name in ("revenue", "cogs", "quantity")})
    months = sides.groupBy("month_start").agg(
        money_sum("revenue").alias("left_revenue"),
        money_sum("right_revenue").alias("right_revenue"),
        F.count_if(early).alias("early_lines"),
        *[
            F.sum(name).eqNullSafe(F.sum(f"right_{name}")).alias(f"same_{name}")
            for name in ("revenue", "cogs", "quantity")
        ],
    )
    differs = ~(F.col("same_revenue") & F.col("same_cogs") & F.col("same_quantity"))
    status = F.when(F.col("early_lines") == 0, "missing_right").when(differs, "differs")
    return (
        months.select("month_start", status.alias("status"), "left_revenue", "right_revenue")
        .filter(F.col("status").isNotNull())
        .orderBy("month_start")
    )


FACT_PARTITIONS = ("order_month", "load_batch")
# Business columns that the fact replaces by keys; stored beside it, they tell whether a line is known.
FACT_ORIGIN = ("order_date", "customer_id")


def write_fact_batch(
    lines: DataFrame, history: DataFrame, path: str, batch: str, probe: DataFrame | None = None
) -> None:
    """Write the order fact of staged ``lines`` as load batch ``batch`` of the table at ``path``.

    The table is partitioned by order month and load batch. Writing replaces
    only the ``(order_month, batch)`` partitions present in ``lines``, so other
    months are never rewritten and repeating a batch leaves the same table.
    """
    tagged = lines.withColumns({"order_month": month_start("order_date"), "load_batch": F.lit(batch)})
    fact = fct_orders(tagged, history, keep=(*FACT_ORIGIN, *FACT_PARTITIONS), probe=probe)
    (
        # Gathers a month's rows, so that it gets a few files instead of one per task.
        fact.hint("rebalance", "order_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*FACT_PARTITIONS)
        .parquet(path)
    )


def build_orders_fact(raw_orders: DataFrame, history: DataFrame, path: str, landed_before: dt.datetime,
                      batch: str = "initial") -> None:
    """Store the order fact over the rows that landed before ``landed_before``."""
    landed = raw_orders.filter(F.col("ingested_at") < wall_clock(landed_before))
    write_fact_batch(stage_orders(landed), history, path, batch, probe=landed)


def new_lines(spark: SparkSession, raw_orders: DataFrame, path: str, landed_since: dt.datetime, batch: str) -> DataFrame:
    """Staged lines landed since ``landed_since`` that no batch but ``batch`` of the stored fact holds.

    Reads only the raw rows landed since then, and of the fact only the months
    that these touch.
    """
    landed = stage_orders(raw_orders.filter(F.col("ingested_at") >= wall_clock(landed_since)))
    arrived_dir = new_work_dir(spark, "arrived_lines")
    landed.write.parquet(arrived_dir)
    arrived = spark.read.parquet(arrived_dir)
    # One value per calendar month; they select the fact's folders before anything is read.
    months = [r[0] for r in arrived.select(month_start("order_date")).distinct().collect()]
    touched = F.col("order_month").isin([m for m in months if m is not None])
    if None in months:
        touched = touched | F.col("order_month").isNull()
    known = spark.read.parquet(path).filter(touched & (F.col("load_batch") != F.lit(batch)))
    return arrived.subtract(known.select(arrived.columns))


def refresh_orders_fact(
    spark: SparkSession, raw_orders: DataFrame, history: DataFrame, path: str, landed_since: dt.datetime,
    batch: str,
) -> DataFrame:
    """Add lines whose every copy landed at or after ``landed_since`` to the stored fact.

    A later copy of a stored line is recognised in the fact itself
    (:func:`new_lines`), so earlier raw rows are not read again and the
    refreshed table equals a full rebuild. Only the months of new lines get a
    partition written. Returns, per month touched, the number of new lines and
    their revenue, read back from what was stored.
    """
    new_dir = new_work_dir(spark, "new_lines")
    new_lines(spark, raw_orders, path, landed_since, batch).write.parquet(new_dir)
    write_fact_batch(spark.read.parquet(new_dir), history, path, batch)
    written = spark.read.parquet(path).filter(F.col("load_batch") == F.lit(batch))
    return (
        written.groupBy(F.col("order_month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("new_lines"), money_sum("revenue").alias("new_revenue"))
        .orderBy("month_start")
    )


def read_orders_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored order fact without the columns that serve its storage."""
    return spark.read.parquet(path).drop(*FACT_ORIGIN, *FACT_PARTITIONS)


# Plain-SQL restatements of the landing-time reports over the raw tables.
MONTH_CLOSE_RESTATEMENTS_SQL = f"""
WITH {_q.LANDED},
l AS (
    SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month_start,
           CAST(round(quantity * unit_price, 2) AS DECIMAL(18,2)) AS revenue
    FROM landed WHERE order_date BETWEEN {_q.CAL_START} AND {_q.CAL_END}
),
t AS (
    SELECT month_start,
           coalesce(sum(revenue) FILTER (WHERE first_ingested_at < CAST(month_start + INTERVAL 1 MONTH + INTERVAL 4 DAY AS TIMESTAMP)), 0) AS at_close,
           sum(revenue) AS final,
           count(*) FILTER (WHERE first_ingested_at >= CAST(month_start + INTERVAL 1 MONTH + INTERVAL 4 DAY AS TIMESTAMP)) AS late
    FROM l GROUP BY 1
)
SELECT month_start, CAST(at_close AS DECIMAL(18,2)) AS revenue_at_close, CAST(final AS DECIMAL(18,2)) AS revenue_final,
       CAST(final - at_close AS DECIMAL(18,2)) AS restatement, CAST(late AS BIGINT) AS late_lines
FROM t ORDER BY 1
"""

BUILD_AGREEMENT_CHECK_SQL = f"""
WITH lft AS ({REVENUE_SUMMARY_MART_SQL}),
rgt AS ({REVENUE_SUMMARY_MART_SQL.replace(
    "FROM order_lines", "FROM (SELECT * FROM order_lines WHERE ingested_at < TIMESTAMP '2026-01-01') AS order_lines")}),
j AS (
    SELECT coalesce(lft.month_start, rgt.month_start) AS month_start,
           CASE WHEN lft.month_start IS NULL THEN 'missing_left'
                WHEN rgt.month_start IS NULL THEN 'missing_right'
                WHEN lft.revenue IS DISTINCT FROM rgt.revenue OR lft.cogs IS DISTINCT FROM rgt.cogs
                     OR lft.units_sold IS DISTINCT FROM rgt.units_sold THEN 'differs' END AS status,
           lft.revenue AS left_revenue, rgt.revenue AS right_revenue
    FROM lft FULL OUTER JOIN rgt ON lft.month_start = rgt.month_start
)
SELECT * FROM j WHERE status IS NOT NULL ORDER BY 1
"""

INCREMENTAL_ORDERS_FACT_REFRESH_SQL = f"""
WITH {_q.LANDED}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, CAST(count(*) AS BIGINT) AS new_lines,
       CAST(sum(round(quantity * unit_price, 2)) AS DECIMAL(18,2)) AS new_revenue
FROM landed WHERE first_ingested_at >= TIMESTAMP '2025-10-01'
GROUP BY 1 ORDER BY 1
"""
