"""Builders for small hand-made frames with the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from kpiforge.sources.schemas import CLAIMS, CUSTOMER_EXTRACTS, ORDER_LINES, SUBSCRIPTION_EVENTS

D = Decimal
day = dt.date
stamp = dt.datetime


def order(order_id, qty, price, cost="0.00", when=day(2024, 1, 15), customer=1, product=101, geo=1, channel=1,
          discount="0.00", ingested=None, source="f1"):
    return (order_id, customer, product, when, geo, channel, qty, D(price), D(cost), D(discount),
            ingested or stamp(when.year, when.month, when.day, 12), source)


def orders_df(spark, rows):
    return spark.createDataFrame(rows, ORDER_LINES)


def event(event_id, customer, when, kind, delta=None):
    if delta is None:
        delta = "5.99" if kind == "signup" else "-5.99"
    return (event_id, customer, when, kind, D("5.99"), D(delta), stamp(when.year, when.month, when.day, 9))


def events_df(spark, rows):
    return spark.createDataFrame(rows, SUBSCRIPTION_EVENTS)


def claim(claim_id, order_id, when, kind="warranty", resolution="replaced", cost="100.00"):
    return (claim_id, order_id, when, kind, resolution, D(cost))


def claims_df(spark, rows):
    return spark.createDataFrame(rows, CLAIMS)


def extract(customer, geo, channel, at, signup=day(2024, 1, 1)):
    return (customer, signup, geo, channel, at)


def extracts_df(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_EXTRACTS)
