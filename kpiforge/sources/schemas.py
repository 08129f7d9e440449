"""Declared schemas of the seven raw sources and their business columns.

Every source is read with these types; nothing is inferred. Ids are bigint,
money is decimal(18,2), days are dates and landing stamps are timestamps
without a zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ORDER_LINES = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("product_id", LongType()),
    ("order_date", DateType()),
    ("geo_id", LongType()),
    ("channel_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", _MONEY),
    ("unit_cost", _MONEY),
    ("discount_amount", _MONEY),
    ("ingested_at", TimestampNTZType()),
    ("source_file", StringType()),
)

CUSTOMER_EXTRACTS = _schema(
    ("customer_id", LongType()),
    ("signup_date", DateType()),
    ("geo_id", LongType()),
    ("acquisition_channel_id", LongType()),
    ("extracted_at", TimestampNTZType()),
)

SUBSCRIPTION_EVENTS = _schema(
    ("event_id", LongType()),
    ("customer_id", LongType()),
    ("event_date", DateType()),
    ("event_type", StringType()),
    ("plan_price", _MONEY),
    ("mrr_delta", _MONEY),
    ("ingested_at", TimestampNTZType()),
)

CLAIMS = _schema(
    ("claim_id", LongType()),
    ("order_id", LongType()),
    ("claim_date", DateType()),
    ("claim_type", StringType()),
    ("resolution", StringType()),
    ("cost_to_company", _MONEY),
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("ring_model", StringType()),
    ("color", StringType()),
    ("list_price", _MONEY),
    ("unit_cost", _MONEY),
)

GEO = _schema(
    ("geo_id", LongType()),
    ("country", StringType()),
    ("region", StringType()),
    ("state", StringType()),
)

CHANNELS = _schema(
    ("channel_id", LongType()),
    ("channel_name", StringType()),
)

# Stored control reports of earlier builds; not a source of the build itself.
CONTROL_REPORTS = _schema(
    ("build_id", LongType()),
    ("control_name", StringType()),
    ("severity", StringType()),
    ("failures", LongType()),
    ("reported_at", TimestampNTZType()),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "order_lines": ORDER_LINES,
    "customer_extracts": CUSTOMER_EXTRACTS,
    "subscription_events": SUBSCRIPTION_EVENTS,
    "claims": CLAIMS,
    "products": PRODUCTS,
    "geo": GEO,
    "channels": CHANNELS,
}

# Columns that identify a delivered row; copies equal on these collapse in staging.
ORDER_BUSINESS_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "geo_id",
    "channel_id",
    "quantity",
    "unit_price",
    "unit_cost",
    "discount_amount",
]
EVENT_BUSINESS_COLUMNS = ["event_id", "customer_id", "event_date", "event_type", "plan_price", "mrr_delta"]
CUSTOMER_COLUMNS = ["customer_id", "signup_date", "geo_id", "acquisition_channel_id", "extracted_at"]

# Sources whose whole-row repeats are removed in staging, with the columns compared.
DEDUPLICATED_ON: dict[str, list[str]] = {
    "order_lines": ORDER_BUSINESS_COLUMNS,
    "subscription_events": EVENT_BUSINESS_COLUMNS,
    "customer_extracts": CUSTOMER_COLUMNS,
}
