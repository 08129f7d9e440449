"""The whole build: controls, publishing gate and what a failed build leaves behind."""

from __future__ import annotations

import os

import pytest

from kpiforge.operators.history import replay_extracts
from kpiforge.operators import controls as ctl


def test_controls_of_one_key_read_it_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    # Made-up keys: digests, one of them repeated, and texts that only look like one.
    keys = ["0a1b", "0a1b", "0A1B", "0a1", "", "ring", None]
    parent = spark.createDataFrame([(k,) for k in keys], "sk string").mapInArrow(counted, "sk string")
    orders = spark.createDataFrame([(k,) for k in ["0a1b", "0A1B", "0A1b", "0a1", "", None, "ff", "ff"]], "sk string")
    events = spark.createDataFrame([(k,) for k in ["ring", "Ring", "0a1b"]], "customer string")
    declared = [ctl.relationship("orders", "sk", "customers", "sk", "warn"), ctl.unique("customers", "sk"),
                ctl.relationship("events", "customer", "customers", "sk")]
    report = ctl.run_controls(spark, {"customers": parent, "orders": orders, "events": events}, declared).collect()
    assert [(r.failures, r.status) for r in report] == [(3, "warn"), (2, "error"), (1, "error")]
    assert reads.value == len(keys)
