"""The type-2 history operator on an entity other than customers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from kpiforge.operators import scd2
from kpiforge.session import shuffle_partitions_for

D = Decimal
t = dt.datetime


def test_price_history_of_products(spark):
    # Made-up catalogue snapshots: product 1 changes price and back, product 2
    # gains a colour, product 3 appears late.
    snaps = spark.createDataFrame(
        [
            (1, D("10.00"), "red", t(2024, 1, 1)), (2, D("5.00"), None, t(2024, 1, 1)),
            (1, D("12.00"), "red", t(2024, 2, 1)), (2, D("5.00"), "blue", t(2024, 2, 1)),
            (1, D("10.00"), "red", t(2024, 3, 1)), (3, D("7.00"), "green", t(2024, 3, 1)),
        ],
        "product_id long, list_price decimal(18,2), color string, snapshot_at timestamp_ntz",
    )
    rebuilt = scd2.history_from_snapshots(snaps, "product_id", ["list_price", "color"], "snapshot_at", "product_sk")
    merged = None
    for stamp in [t(2024, 1, 1), t(2024, 2, 1), t(2024, 3, 1)]:
        batch = snaps.filter(snaps.snapshot_at == stamp)
        merged = scd2.merge_snapshot(merged, batch, "product_id", ["list_price", "color"], stamp, "product_sk")
    cols = ["product_sk", "product_id", "list_price", "color", "valid_from", "valid_to", "is_current"]
    got = sorted(tuple(r) for r in rebuilt.select(*cols).collect())
    assert got == sorted(tuple(r) for r in merged.select(*cols).collect())
    versions = {(r.product_id, r.list_price, r.color, r.valid_to is None) for r in rebuilt.collect()}
    assert versions == {
        (1, D("10.00"), "red", False), (1, D("12.00"), "red", False), (1, D("10.00"), "red", True),
        (2, D("5.00"), None, False), (2, D("5.00"), "blue", True),
        (3, D("7.00"), "green", True),
    }
    as_of = scd2.versions_covering(rebuilt, t(2024, 2, 15)).collect()
    assert {(r.product_id, r.list_price) for r in as_of} == {(1, D("12.00")), (2, D("5.00"))}


def test_shuffle_partitions_scale_with_the_shuffle_up_to_a_limit():
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(10 * 1024**3) == 80
    assert shuffle_partitions_for(100 * 1024**4) == 20_000
    assert shuffle_partitions_for(100 * 1024**4, ceiling=50_000) == 50_000
