"""Monthly KPI figures kept current from each day's newly landed rows, with a log of every revision.

A run takes the rows that landed since the last one, leaves out copies of lines and ledger entries
that had landed before, and adds what is left to the stored figures of its months. Each day on which
something of a month landed becomes a revision of that month. Other months are neither read nor
written, and no earlier row of the sources is read again.

Folders under the log's path:

* ``landed/run=<id>/month_start=<month>/`` - checksums of the lines and ledger entries applied.
* ``revisions/run=<id>/`` - the revisions that a run added.
* ``runs/`` - one row per complete run. Files of a run cut short have none and are ignored, so the
  next run applies the same days again. One job at a time may write to a log.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions import sqltext as _q
from kpiforge.functions.calendar import CALENDAR_END, CALENDAR_START, month_start, wall_clock
from kpiforge.functions.money import MONEY, line_amount
from kpiforge.sources.schemas import EVENT_BUSINESS_COLUMNS, ORDER_BUSINESS_COLUMNS
from kpiforge.sources.tables import append_row, new_work_dir, read_if_exists

# Stored figures and their types, in the order of the log's columns.
FIGURES = {
    "revenue": "decimal(18,2)",
    "cogs": "decimal(18,2)",
    "units_sold": "bigint",
    "new_subscribers": "bigint",
    "churned_subscribers": "bigint",
    "warranty_claims": "bigint",
}
_FIGURES_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in FIGURES.items())
_REVISIONS = f"run string, month_start date, loaded_on date, revision bigint, {_FIGURES_SCHEMA}"
_LANDED = "run string, month_start date, a bigint, b bigint"
_RUNS = "run string, applied_to date"


def _arrivals(rows: DataFrame, columns: list[str], day: str, figures: dict[str, Column], since: dt.date | None, until: dt.date) -> DataFrame:
    """Distinct rows that landed after day ``since`` and up to ``until``, with their month, checksum and figures."""
    landed = rows.where(F.col("ingested_at") < wall_clock(dt.datetime.combine(until, dt.time()) + dt.timedelta(days=1)))
    if since is not None:
        landed = landed.where(F.col("ingested_at") >= wall_clock(dt.datetime.combine(since, dt.time()) + dt.timedelta(days=1)))
    in_calendar = F.col(day).between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))
    distinct = landed.where(in_calendar).groupBy(*columns).agg(F.min("ingested_at").cast("date").alias("loaded_on"))
    # The hash functions skip NULLs, so each value goes with its own NULL flag.
    values = [F.lit(columns[0]), *[v for c in columns for v in (F.col(c), F.col(c).isNull())]]
    return distinct.select(
        month_start(day).alias("month_start"), "loaded_on", F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"),
        *[F.coalesce(figures.get(name, F.lit(0)), F.lit(0)).cast(kind).alias(name) for name, kind in FIGURES.items()],
    )


def apply_landed_days(path: str, orders: DataFrame, events: DataFrame, claims: DataFrame, until: dt.date | None = None) -> None:
    """Bring the log at ``path`` up to day ``until``, by default the last on which anything landed.

    Takes the raw sources. Order lines and ledger entries land when their first copy does, claims on
    their date. Days already applied are skipped.
    """
    spark = orders.sparkSession
    runs = read_if_exists(spark, f"{path}/runs", _RUNS)
    done = [] if runs is None else runs.collect()
    since = max((r.applied_to for r in done), default=None)
    if until is None:
        last = [t.agg(F.max(c).cast("date")).first()[0] for t, c in ((orders, "ingested_at"), (events, "ingested_at"), (claims, "claim_date"))]
        until = max((d for d in last if d is not None), default=None)
    if until is None or (since is not None and until <= since):
        return

    work, run = new_work_dir(spark, "landed_rows"), uuid.uuid4().hex
    one = F.lit(1)
    lines = _arrivals(orders, ORDER_BUSINESS_COLUMNS, "order_date", {
        "revenue": line_amount("quantity", "unit_price"), "cogs": line_amount("quantity", "unit_cost"), "units_sold": F.col("quantity")}, since, until)
    entries = _arrivals(events, EVENT_BUSINESS_COLUMNS, "event_date", {
        "new_subscribers": F.when(F.col("event_type") == "signup", one),
        "churned_subscribers": F.when(F.col("event_type") == "cancel", one)}, since, until)
    entries = entries.where("new_subscribers + churned_subscribers > 0")
    lines.unionByName(entries).write.parquet(f"{work}/arrived")
    arrived = spark.read.parquet(f"{work}/arrived")
    months = [r[0] for r in arrived.select("month_start").distinct().collect()]
    applied = [r.run for r in done]
    landed = read_if_exists(spark, f"{path}/landed", _LANDED) if months else None
    if landed is not None:
        # Copies have the same month, so the other months' folders aren't opened.
        known = landed.where(F.col("month_start").isin(months) & F.col("run").isin(applied)).select("month_start", "a", "b")
        arrived = arrived.join(known, ["month_start", "a", "b"], "left_anti")
    arrived.write.partitionBy("month_start").parquet(f"{work}/new")
    new = spark.read.schema(arrived.schema).parquet(f"{work}/new") if months else arrived
    new.select("month_start", "a", "b").hint("rebalance", "month_start").write.partitionBy("month_start").parquet(f"{path}/landed/run={run}")

    filed = claims.where((F.col("claim_type") == "warranty") & F.col("claim_date").between(F.lit(CALENDAR_START), F.lit(min(until, CALENDAR_END))))
    if since is not None:
        filed = filed.where(F.col("claim_date") > F.lit(since))
    claimed = filed.select(
        month_start("claim_date").alias("month_start"), F.col("claim_date").alias("loaded_on"),
        *[F.lit(int(name == "warranty_claims")).cast(kind).alias(name) for name, kind in FIGURES.items()])
    per_day = new.drop("a", "b").unionByName(claimed).groupBy("month_start", "loaded_on").agg(
        *[F.sum(name).cast(kind).alias(name) for name, kind in FIGURES.items()])

    before = _revisions(spark, path, applied).groupBy("month_start").agg(
        F.max("revision").alias("revision"), F.max_by(F.struct(*FIGURES), "revision").alias("before"))
    # Days and months only from here on, so the window holds a calendar's worth of rows.
    so_far = Window.partitionBy("month_start").orderBy("loaded_on")
    none = F.lit(0)
    per_day.join(before, "month_start", "left").select(
        "month_start", "loaded_on",
        (F.coalesce("revision", none) + F.row_number().over(so_far)).cast("bigint").alias("revision"),
        *[(F.coalesce(F.col(f"before.{name}"), none) + F.sum(name).over(so_far)).cast(kind).alias(name) for name, kind in FIGURES.items()],
    ).coalesce(1).write.parquet(f"{path}/revisions/run={run}")
    append_row(spark, f"{path}/runs", _RUNS, (run, until))


def _revisions(spark: SparkSession, path: str, runs: list[str]) -> DataFrame:
    stored = read_if_exists(spark, f"{path}/revisions", _REVISIONS)
    return spark.createDataFrame([], _REVISIONS) if stored is None else stored.where(F.col("run").isin(runs))


def revision_log(spark: SparkSession, path: str) -> DataFrame:
    """Every revision of every month so far: ``month_start, loaded_on, revision`` and the month's figures after it."""
    runs = read_if_exists(spark, f"{path}/runs", _RUNS)
    complete = [] if runs is None else [r.run for r in runs.collect()]
    return _revisions(spark, path, complete).drop("run").orderBy("month_start", "revision")


# Plain-SQL restatement over the raw tables.
KPI_REVISION_LOG_SQL = f"""
WITH {_q.LANDED},
e AS (
    SELECT event_id, event_date, event_type, min(ingested_at) AS first_at FROM subscription_events
    GROUP BY event_id, customer_id, event_date, event_type, plan_price, mrr_delta
),
c AS (
    SELECT order_date AS day, CAST(first_ingested_at AS DATE) AS loaded_on, round(quantity * unit_price, 2) AS revenue,
           round(quantity * unit_cost, 2) AS cogs, quantity AS units, 0 AS s, 0 AS x, 0 AS w FROM landed
    UNION ALL SELECT event_date, CAST(first_at AS DATE), 0, 0, 0, CAST(event_type = 'signup' AS INT), CAST(event_type = 'cancel' AS INT), 0
    FROM e WHERE event_type IN ('signup', 'cancel')
    UNION ALL SELECT claim_date, claim_date, 0, 0, 0, 0, 0, 1 FROM claims WHERE claim_type = 'warranty'
),
d AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month_start, loaded_on, sum(revenue) AS revenue, sum(cogs) AS cogs,
           sum(units) AS units, sum(s) AS s, sum(x) AS x, sum(w) AS w
    FROM c WHERE day BETWEEN {_q.CAL_START} AND {_q.CAL_END} GROUP BY 1, 2
)
SELECT month_start, loaded_on, row_number() OVER m AS revision, CAST(sum(revenue) OVER m AS DECIMAL(18,2)) AS revenue,
       CAST(sum(cogs) OVER m AS DECIMAL(18,2)) AS cogs, CAST(sum(units) OVER m AS BIGINT) AS units_sold,
       CAST(sum(s) OVER m AS BIGINT) AS new_subscribers, CAST(sum(x) OVER m AS BIGINT) AS churned_subscribers,
       CAST(sum(w) OVER m AS BIGINT) AS warranty_claims
FROM d WINDOW m AS (PARTITION BY month_start ORDER BY loaded_on)
"""
