"""Joins of a large fact to a keyed dimension that stay balanced when a few keys are hot.

A key holding a large share of the fact rows (one marketplace account can
book a third of all order lines) would send all of them to one task of a
shuffle join. :func:`join_salting_hot_keys` finds such keys first. Their
dimension rows are broadcast: a key is hot only if it holds at least ``share``
of the rows, so there are at most ``1 / share`` of them. Their fact rows are
spread evenly over all tasks of the shuffle that joins the other keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds at least this share of the rows; at most
# 1 / HOT_KEY_SHARE keys can be hot.
HOT_KEY_SHARE = 0.001


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Keys that may hold at least ``share`` of the rows of ``df``: a bounded superset.

    One pass of Spark's frequent-items sketch: every key at or above the
    share is returned, plus possibly a few below it, and never more than
    ``1 / share`` keys. Nothing is shuffled; each task keeps a bounded
    counter map and only the merged sketch reaches the driver. A key below
    the share that slips in is merely spread, which changes no result.
    """
    if not 1e-4 <= share <= 1:  # the sketch's own limit
        raise ValueError("share must lie between 0.0001 and 1")
    found = df.select(key).stat.freqItems([key], share).first()[0]
    return [k for k in found if k is not None]


def join_salting_hot_keys(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    share: float = HOT_KEY_SHARE,
    probe: DataFrame | None = None,
) -> DataFrame:
    """``fact.join(dim, key, how)`` with the rows of hot keys and NULL keys spread over all tasks.

    Hot keys are found on ``probe`` (by default the fact itself); pass the raw
    table when the fact is an expensive lazy plan. A fact row's salt is a
    hash of its own values, so a recomputed task salts it the same way. Salted
    rows find nothing in the shuffle join, and hot ones get their dimension
    row from the broadcast. ``dim`` should hold one row per key.
    """
    if how not in ("left", "inner"):
        raise ValueError("only left and inner joins are salted")
    hot = hot_keys(probe if probe is not None else fact, key, share)
    if not hot:
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    row_hash = F.xxhash64(*[F.col(c) for c in fact.columns])
    salted = fact.withColumn("_salt", F.when(F.col(key).isNull() | is_hot, row_hash).otherwise(F.lit(0)))
    others = [c for c in dim.columns if c != key]
    known = dim.withColumn("_found", F.lit(True))
    cold = known.where(~is_hot).withColumn("_salt", F.lit(0).cast("long"))
    few = known.where(is_hot).withColumnsRenamed({c: f"_hot_{c}" for c in [*others, "_found"]})
    joined = salted.join(cold, [key, "_salt"], "left").join(F.broadcast(few), key, "left")
    if how == "inner":
        joined = joined.where(F.coalesce("_found", "_hot__found", F.lit(False)))
    return joined.select(key, *[c for c in fact.columns if c != key], *[F.coalesce(c, f"_hot_{c}").alias(c) for c in others])
