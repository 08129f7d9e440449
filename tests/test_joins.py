"""Salted joins equal plain joins, whatever keys are hot."""

from __future__ import annotations

from oracle import normalised

from kpiforge.operators.joins import hot_keys, join_salting_hot_keys


def test_hot_keys_find_every_heavy_key_and_stay_bounded(spark):
    # Made-up fact: key 1 holds half the rows, key 2 a fifth, the rest are spread thin.
    rows = [(1, i) for i in range(500)] + [(2, i) for i in range(200)] + [(k, k) for k in range(3, 303)]
    fact = spark.createDataFrame(rows + [(None, 0)] * 5, "k long, v long")
    hot = hot_keys(fact, "k", share=0.1)
    assert {1, 2} <= set(hot)
    assert len(hot) <= 10 and None not in hot


def test_salted_join_equals_plain_join(spark):
    # Made-up fact with two hot keys, cold keys, a cold and a hot key missing
    # from the dimension and NULL keys; the dimension holds one row per key.
    rows = [(1, i) for i in range(300)] + [(2, i) for i in range(200)] + [(k, k) for k in range(3, 60)]
    rows += [(999, 1), (None, 2), (None, 3)] + [(1000, i) for i in range(100)]
    fact = spark.createDataFrame(rows, "k long, v long")
    dim = spark.createDataFrame([(k, f"name{k}" if k % 7 else None) for k in range(1, 60)], "k long, name string")
    for how in ("left", "inner"):
        salted = join_salting_hot_keys(fact, dim, "k", how, share=0.05)
        plain = fact.join(dim, "k", how)
        assert salted.columns == plain.columns
        assert normalised([tuple(r) for r in salted.select("k", "v", "name").collect()]) == normalised(
            [tuple(r) for r in plain.select("k", "v", "name").collect()]
        )
