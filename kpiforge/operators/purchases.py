"""What customers buy next, and how long they wait."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions import sqltext as _q
from kpiforge.operators.membership import MARKETPLACE_ACCOUNT


def repeat_purchase_paths(staged_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases and median days between them per ring model bought before and ring model bought next.

    A customer's lines are taken in order of date, order id and product id. The marketplace account,
    which books sales for many buyers, is left out. Products missing from the catalogue are the NULL model.
    """
    model = products.select("product_id", "ring_model")
    lines = staged_orders.where(~F.col("customer_id").eqNullSafe(F.lit(MARKETPLACE_ACCOUNT))).join(model, "product_id", "left")
    in_order = Window.partitionBy("customer_id").orderBy("order_date", "order_id", "product_id")
    pairs = lines.select(
        F.lag("ring_model").over(in_order).alias("from_model"), F.col("ring_model").alias("to_model"),
        F.datediff("order_date", F.lag("order_date").over(in_order)).alias("days"), F.row_number().over(in_order).alias("nth"),
    ).where("nth > 1")
    return pairs.groupBy("from_model", "to_model").agg(F.count("*").alias("purchases"), F.median("days").alias("median_days"))


# Plain-SQL restatement over the raw tables.
REPEAT_PURCHASE_PATHS_SQL = f"""
WITH {_q.STAGED_ORDERS},
l AS (
    SELECT ring_model AS to_model, lag(ring_model) OVER w AS from_model, order_date - lag(order_date) OVER w AS days, row_number() OVER w AS nth
    FROM staged LEFT JOIN products USING (product_id)
    WHERE customer_id IS DISTINCT FROM {MARKETPLACE_ACCOUNT}
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id, product_id)
)
SELECT from_model, to_model, count(*) AS purchases, CAST(median(days) AS DOUBLE) AS median_days
FROM l WHERE nth > 1 GROUP BY ALL
"""
