"""Staging: typed raw rows, whole-row repeats removed, nothing else dropped.

Deduplication is on the business columns, never on a key alone: two rows that
share an ``order_id`` but differ anywhere else both survive, and a later
uniqueness control reports them. Zero quantities, zero prices, missing
geography and unknown customers are kept so that every figure ties back to
what was delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.operators.scd2 import gathered
from kpiforge.sources.schemas import (
    CUSTOMER_COLUMNS,
    EVENT_BUSINESS_COLUMNS,
    ORDER_BUSINESS_COLUMNS,
)


def stage_orders(raw: DataFrame) -> DataFrame:
    """One row per distinct combination of the ten order business columns.

    ``ingested_at`` and ``source_file`` are dropped first, so copies landed by
    different files collapse. The distinct aggregates map-side before its
    shuffle, so a heavily replayed row never reaches one reducer in bulk.
    """
    return raw.select(*ORDER_BUSINESS_COLUMNS).distinct()


def stage_orders_with_landing(raw: DataFrame) -> DataFrame:
    """Staged orders plus ``first_ingested_at``, the earliest landing of each line."""
    return raw.groupBy(*ORDER_BUSINESS_COLUMNS).agg(F.min("ingested_at").alias("first_ingested_at"))


def stage_subscription_events(raw: DataFrame) -> DataFrame:
    """One row per distinct combination of the six ledger business columns."""
    return raw.select(*EVENT_BUSINESS_COLUMNS).distinct()


def stage_customer_extracts(raw: DataFrame) -> DataFrame:
    """Customer extract rows with exact repeats (re-delivered files) removed."""
    return raw.select(*CUSTOMER_COLUMNS).distinct()


def stage_customers(raw_extracts: DataFrame) -> DataFrame:
    """Current customer list: each customer's row from the latest extract listing it.

    A NULL channel in that extract stays NULL. Two different rows for one
    customer in that extract make the job fail, since no rule can choose.
    """
    rows = gathered(raw_extracts.select(*CUSTOMER_COLUMNS), "customer_id").distinct()
    by_customer = Window.partitionBy("customer_id")
    latest = rows.withColumn("_latest", F.max("extracted_at").over(by_customer)).filter(
        F.col("extracted_at") == F.col("_latest")
    )
    latest = latest.withColumn("_rows", F.count(F.lit(1)).over(by_customer))
    conflict = F.raise_error(
        F.concat(F.lit("conflicting rows for customer "), F.col("customer_id").cast("string"), F.lit(" in its latest extract"))
    )
    return latest.select(
        "customer_id",
        "signup_date",
        "geo_id",
        F.when(F.col("_rows") > 1, conflict.cast("bigint"))
        .otherwise(F.col("acquisition_channel_id"))
        .alias("acquisition_channel_id"),
    )


def stage_claims(raw: DataFrame) -> DataFrame:
    """Claims as delivered; text keeps its case and spaces, no deduplication."""
    return raw.select("claim_id", "order_id", "claim_date", "claim_type", "resolution", "cost_to_company")


def stage_geo(raw: DataFrame) -> DataFrame:
    """Geography lookup; an empty state becomes NULL, all other text is kept byte for byte."""
    return raw.select("geo_id", "country", "region", F.nullif(F.col("state"), F.lit("")).alias("state"))


def stage_products(raw: DataFrame) -> DataFrame:
    """Product catalogue with its five columns."""
    return raw.select("product_id", "ring_model", "color", "list_price", "unit_cost")


def stage_channels(raw: DataFrame) -> DataFrame:
    """Sales channel lookup."""
    return raw.select("channel_id", "channel_name")


STAGERS = {
    "order_lines": stage_orders,
    "customer_extracts": stage_customer_extracts,
    "subscription_events": stage_subscription_events,
    "claims": stage_claims,
    "products": stage_products,
    "geo": stage_geo,
    "channels": stage_channels,
}


# Plain-SQL restatements of staging over the raw tables.
STAGED_ORDERS_SQL = """
SELECT DISTINCT order_id, customer_id, product_id, order_date, geo_id, channel_id,
       quantity, unit_price, unit_cost, discount_amount
FROM order_lines
"""

STAGED_SUBSCRIPTION_EVENTS_SQL = """
SELECT DISTINCT event_id, customer_id, event_date, event_type, plan_price, mrr_delta
FROM subscription_events
"""

STAGED_CUSTOMERS_SQL = """
WITH ext AS (SELECT DISTINCT * FROM customer_extracts),
l AS (SELECT *, max(extracted_at) OVER (PARTITION BY customer_id) AS latest FROM ext)
SELECT customer_id, signup_date, geo_id, acquisition_channel_id FROM l WHERE extracted_at = latest
"""

STAGED_GEO_SQL = """
SELECT geo_id, country, region, nullif(state, '') AS state FROM geo
"""
