"""Data population and data-quality measurements over the raw sources.

Defects are measured from the data rather than assumed: repeats are raw rows
minus staged rows, orphans come from anti joins, and everything a report
needs from one table is computed in a single aggregate pass over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.functions import sqltext as _q
from kpiforge.functions.money import MONEY, pct


def first_orders(staged_orders: DataFrame) -> DataFrame:
    """Each buyer's first order: ``customer_id``, ``first`` and ``order_count``.

    The first order is the earliest ``order_date``; ties go to the lowest
    ``order_id``, then ``product_id``, then ``channel_id``. The minimum of a
    struct is an ordinary partial aggregate, so a buyer holding a large share
    of the lines (the marketplace account) is combined map-side.
    """
    first = F.min(F.struct("order_date", "order_id", "product_id", "channel_id", "geo_id"))
    return staged_orders.groupBy("customer_id").agg(first.alias("first"), F.count(F.lit(1)).alias("order_count"))


def customers_from_orders(staged_orders: DataFrame) -> DataFrame:
    """One row per buyer with signup date, geography and channel from the first order."""
    return first_orders(staged_orders).select(
        "customer_id",
        F.col("first.order_date").alias("signup_date"),
        F.col("first.geo_id").alias("geo_id"),
        F.col("first.channel_id").alias("acquisition_channel_id"),
        F.col("first.order_id").alias("first_order_id"),
        "order_count",
    )


def _rate(defects: Column, denominator: Column) -> Column:
    ratio = F.try_divide(defects.cast("decimal(20,0)"), denominator.cast("decimal(20,0)"))
    return F.round(ratio, 6).cast("double")


def _stack(*parts: DataFrame) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def defect_profile(
    raw_orders: DataFrame,
    staged_orders: DataFrame,
    raw_events: DataFrame,
    staged_events: DataFrame,
    extracts: DataFrame,
    claims: DataFrame,
    workers: int = 6,
) -> DataFrame:
    """Count and rate of each known defect class, one row per defect.

    Each source is scanned once into named counts. Staged orders are first
    reduced to one row per customer before they meet the extract customer
    list, so a customer holding a large share of the lines adds one row to
    that join. A customer misses the channel if no row of the latest extract
    that lists them names one; different rows of one extract are no error
    here. The counting jobs are independent and run side by side; only
    their dozen counts come back, and the seven report rows are built from
    them.
    """
    from concurrent.futures import ThreadPoolExecutor

    per_customer = staged_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("geo_id").isNull()).alias("missing_geo"),
        F.count_if((F.col("quantity") == 0) | (F.col("unit_price") == 0)).alias("zero_qty_or_price"),
    )
    known = extracts.select("customer_id").distinct().withColumn("_known", F.lit(True))
    orders = per_customer.join(known, "customer_id", "left").agg(
        F.sum("lines").alias("staged"),
        F.sum("missing_geo").alias("missing_geo"),
        F.sum(F.when(F.col("_known").isNull(), F.col("lines")).otherwise(0)).alias("unknown_customer"),
        F.sum("zero_qty_or_price").alias("zero_qty_or_price"),
    )
    # A NULL channel is less than any other, so the greatest pair has one if the latest extract does.
    latest = extracts.groupBy("customer_id").agg(
        F.max(F.struct("extracted_at", "acquisition_channel_id")).alias("latest")
    )
    order_ids = raw_orders.select(F.col("order_id").alias("_oid")).distinct()
    claim_rows = claims.join(order_ids, F.col("order_id") == F.col("_oid"), "left")
    jobs = [
        orders,
        raw_orders.agg(F.count(F.lit(1)).alias("raw_orders")),
        claim_rows.agg(F.count(F.lit(1)).alias("claims"), F.count_if(F.col("_oid").isNull()).alias("orphan_claims")),
        latest.agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("latest.acquisition_channel_id").isNull()).alias("missing_channel"),
        ),
        raw_events.agg(F.count(F.lit(1)).alias("raw_events")),
        staged_events.agg(F.count(F.lit(1)).alias("staged_events")),
    ]
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        rows = list(pool.map(lambda df: df.first().asDict(), jobs))
    n = {k: int(v or 0) for row in rows for k, v in row.items()}
    report = [
        ("duplicate_order_rows", n["raw_orders"] - n["staged"], n["staged"]),
        ("orders_missing_geo", n["missing_geo"], n["staged"]),
        ("orders_unknown_customer", n["unknown_customer"], n["staged"]),
        ("orders_zero_qty_or_price", n["zero_qty_or_price"], n["staged"]),
        ("orphan_claims", n["orphan_claims"], n["claims"]),
        ("customers_missing_channel", n["missing_channel"], n["customers"]),
        ("duplicate_event_rows", n["raw_events"] - n["staged_events"], n["staged_events"]),
    ]
    spark = staged_orders.sparkSession
    counts = spark.createDataFrame(report, "defect string, defects bigint, denominator bigint")
    return counts.withColumn("rate", _rate(F.col("defects"), F.col("denominator")))


def inject_defects(
    staged_orders: DataFrame,
    missing_geo_every: int = 101,
    unknown_customer_every: int = 331,
    zero_every: int = 998,
    zero_price_remainder: int = 499,
    duplicate_every: int = 199,
) -> DataFrame:
    """Plant known defects at key-determined rates so every control has something to catch.

    With ``k = order_id``: ``geo_id`` becomes NULL when ``k % 101 = 0``; the
    customer becomes ``-1 - customer_id`` when ``k % 331 = 0``; quantity
    becomes 0 when ``k % 998 = 0`` and the unit price 0.00 when
    ``k % 998 = 499``; finally every row with ``k % 199 = 0`` appears twice.
    The rules are pure functions of the key, so reruns plant the same rows.
    """
    k = F.col("order_id")
    changed = staged_orders.select(
        "order_id",
        F.when(k % unknown_customer_every == 0, -1 - F.col("customer_id")).otherwise(F.col("customer_id")).alias("customer_id"),
        "product_id",
        "order_date",
        F.when(k % missing_geo_every == 0, F.lit(None).cast("bigint")).otherwise(F.col("geo_id")).alias("geo_id"),
        "channel_id",
        F.when(k % zero_every == 0, F.lit(0)).otherwise(F.col("quantity")).cast("int").alias("quantity"),
        F.when(k % zero_every == zero_price_remainder, F.lit(0).cast(MONEY)).otherwise(F.col("unit_price")).alias("unit_price"),
        "unit_cost",
        "discount_amount",
    )
    return changed.unionByName(changed.filter(k % duplicate_every == 0))


def population_summary(
    staged_orders: DataFrame, extracts: DataFrame, staged_events: DataFrame, claims: DataFrame
) -> DataFrame:
    """One row: row counts, orders per customer, distinct members and attach rate.

    Each table contributes its figures as named values from one aggregate
    pass; the values are then folded into the single output row.
    """
    values = _stack(
        staged_orders.agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("buyers"))
        .selectExpr("stack(2, 'orders', orders, 'buyers', buyers) AS (name, n)"),
        extracts.agg(F.count_distinct("customer_id").alias("n")).selectExpr("'customers' AS name", "n"),
        staged_events.agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct(F.when(F.col("event_type") == "signup", F.col("customer_id"))).alias("subscribers"),
        ).selectExpr("stack(2, 'events', events, 'subscribers', subscribers) AS (name, n)"),
        claims.agg(F.count(F.lit(1)).alias("n")).selectExpr("'claims' AS name", "n"),
    )

    def value(name: str) -> Column:
        return F.max(F.when(F.col("name") == name, F.col("n"))).cast("bigint").alias(name)

    one = values.agg(*[value(n) for n in ["orders", "buyers", "customers", "events", "subscribers", "claims"]])
    per_customer = F.round(
        F.try_divide(F.col("orders").cast("decimal(20,0)"), F.col("buyers").cast("decimal(20,0)")), 4
    ).cast("double")
    return one.select(
        "orders",
        "customers",
        "events",
        "claims",
        per_customer.alias("orders_per_customer"),
        "subscribers",
        pct(F.col("subscribers"), F.col("customers"), 2).alias("attach_rate_pct"),
    )


def late_parent_report(lines: DataFrame, extracts: DataFrame) -> DataFrame:
    """Per month: lines whose customer reached the history only after the order date.

    A customer's first stamp is the earliest extract listing it, one row per
    customer before the join. Customers in no extract are counted apart.
    """
    first_seen = extracts.groupBy("customer_id").agg(F.min("extracted_at").alias("_first_seen"))
    # Lines are first counted per customer and day, so a customer with many
    # lines sends at most one row per day to the join.
    per_day = lines.groupBy("customer_id", "order_date", "month_start").agg(F.count(F.lit(1)).alias("_n"))
    tagged = per_day.join(first_seen, "customer_id", "left")
    late = F.col("_first_seen") > F.col("order_date").cast("timestamp_ntz")
    per = tagged.groupBy("month_start").agg(
        F.sum("_n").alias("lines"),
        F.sum(F.when(late, F.col("_n")).otherwise(0)).alias("late_parent_lines"),
        F.sum(F.when(F.col("_first_seen").isNull(), F.col("_n")).otherwise(0)).alias("unknown_customer_lines"),
    )
    return per.withColumn("late_parent_pct", pct(F.col("late_parent_lines"), F.col("lines"), 2))


# Plain-SQL restatements of the population and quality reports over the raw tables.
DEFECT_PROFILE_SQL = f"""
WITH {_q.STAGED_ORDERS}, {_q.STAGED_EVENTS},
last_extract AS (SELECT customer_id, max(extracted_at) AS extracted_at FROM customer_extracts GROUP BY customer_id),
cust AS (
    SELECT customer_id, max(acquisition_channel_id) AS acquisition_channel_id
    FROM customer_extracts JOIN last_extract USING (customer_id, extracted_at) GROUP BY customer_id
),
o AS (
    SELECT count(*) AS staged,
           count(*) FILTER (WHERE geo_id IS NULL) AS mg,
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM customer_extracts c WHERE c.customer_id = s.customer_id)) AS uc,
           count(*) FILTER (WHERE quantity = 0 OR unit_price = 0) AS zq
    FROM staged s
),
k AS (
    SELECT count(*) AS n_claims,
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = c.order_id)) AS orphans
    FROM claims c
),
d AS (
    SELECT (SELECT count(*) FROM order_lines) - staged AS dup_orders, staged, mg, uc, zq, n_claims, orphans,
           (SELECT count(*) FROM cust) AS n_cust,
           (SELECT count(*) FROM cust WHERE acquisition_channel_id IS NULL) AS no_chan,
           (SELECT count(*) FROM subscription_events) - (SELECT count(*) FROM events) AS dup_events,
           (SELECT count(*) FROM events) AS n_events
    FROM o, k
),
r(defect, defects, denominator) AS (
    SELECT 'duplicate_order_rows', dup_orders, staged FROM d
    UNION ALL SELECT 'orders_missing_geo', mg, staged FROM d
    UNION ALL SELECT 'orders_unknown_customer', uc, staged FROM d
    UNION ALL SELECT 'orders_zero_qty_or_price', zq, staged FROM d
    UNION ALL SELECT 'orphan_claims', orphans, n_claims FROM d
    UNION ALL SELECT 'customers_missing_channel', no_chan, n_cust FROM d
    UNION ALL SELECT 'duplicate_event_rows', dup_events, n_events FROM d
)
SELECT defect, CAST(defects AS BIGINT) AS defects, CAST(denominator AS BIGINT) AS denominator,
       {_q.ratio('defects', 'denominator', 6)} AS rate
FROM r
"""

DEFECT_INJECTION_SQL = f"""
WITH {_q.STAGED_ORDERS},
c AS (
    SELECT order_id,
           CASE WHEN order_id % 331 = 0 THEN -1 - customer_id ELSE customer_id END AS customer_id,
           product_id, order_date,
           CASE WHEN order_id % 101 = 0 THEN NULL ELSE geo_id END AS geo_id,
           channel_id,
           CAST(CASE WHEN order_id % 998 = 0 THEN 0 ELSE quantity END AS INTEGER) AS quantity,
           CAST(CASE WHEN order_id % 998 = 499 THEN 0 ELSE unit_price END AS DECIMAL(18,2)) AS unit_price,
           unit_cost, discount_amount
    FROM staged
)
SELECT * FROM c UNION ALL SELECT * FROM c WHERE order_id % 199 = 0
"""

POPULATION_SUMMARY_SQL = f"""
WITH {_q.STAGED_ORDERS}, {_q.STAGED_EVENTS},
t AS (
    SELECT (SELECT count(*) FROM staged) AS orders,
           (SELECT count(DISTINCT customer_id) FROM staged) AS buyers,
           (SELECT count(DISTINCT customer_id) FROM customer_extracts) AS customers,
           (SELECT count(*) FROM events) AS n_events,
           (SELECT count(*) FROM claims) AS n_claims,
           (SELECT count(DISTINCT customer_id) FROM events WHERE event_type = 'signup') AS subscribers
)
SELECT CAST(orders AS BIGINT) AS orders, CAST(customers AS BIGINT) AS customers, CAST(n_events AS BIGINT) AS events,
       CAST(n_claims AS BIGINT) AS claims, {_q.ratio('orders', 'buyers', 4)} AS orders_per_customer,
       CAST(subscribers AS BIGINT) AS subscribers, {_q.pct('subscribers', 'customers', 2)} AS attach_rate_pct
FROM t
"""

LATE_PARENT_REPORT_SQL = f"""
WITH {_q.STAGED_ORDERS}, {_q.LINES},
fs AS (SELECT customer_id, min(extracted_at) AS first_seen FROM customer_extracts GROUP BY 1),
t AS (
    SELECT month_start, count(*) AS n,
           count(*) FILTER (WHERE fs.first_seen > CAST(l.order_date AS TIMESTAMP)) AS late,
           count(*) FILTER (WHERE fs.first_seen IS NULL) AS unknown
    FROM lines l LEFT JOIN fs ON fs.customer_id = l.customer_id GROUP BY 1
)
SELECT month_start, CAST(n AS BIGINT) AS lines, CAST(late AS BIGINT) AS late_parent_lines,
       CAST(unknown AS BIGINT) AS unknown_customer_lines, {_q.pct('late', 'n', 2)} AS late_parent_pct
FROM t
"""
