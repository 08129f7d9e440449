"""What drives a figure: slices behind a change in margin, and effects on members' churn."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.functions.money import MONEY
from kpiforge.operators.membership import ASSUMED_CHURN_BANDS
from kpiforge.sources.tables import new_work_dir

SLICED_BY = ("product_id", "channel_id", "region")
_DRIVERS_SCHEMA = (
    "rank int, slice string, product_id bigint, channel_id bigint, region string, revenue_before decimal(18,2), "
    "revenue_after decimal(18,2), margin_before_pct double, margin_after_pct double, effect_points double"
)


def margin_change_drivers(
    lines: DataFrame, geo: DataFrame, before: tuple[dt.date, dt.date], after: tuple[dt.date, dt.date], least_points: float = 0.05, most: int = 10
) -> DataFrame:
    """Slices of product, channel and region that moved the gross margin between two periods, strongest first.

    A slice's effect is what its profit adds to the total margin beyond the margin before, in
    percentage points; the effects of slices that don't overlap add up to the whole change. Slices of
    one, two or all three dimensions are compared by the part of their effect that their share of the
    revenue doesn't explain. That picks the slice that holds the cause: smaller ones have only a part
    of it, larger ones dilute it. Its lines are then set aside and the rest is searched again, until
    no slice stands out by ``least_points``. ``slice`` names the dimensions that a driver fixes. The last row,
    of rank NULL, is all the rest. ``lines`` needs ``order_date``, ``revenue`` and ``cogs`` besides the keys.
    """
    spark = lines.sparkSession
    is_before, is_after = (F.col("order_date").between(F.lit(a), F.lit(b)) for a, b in (before, after))
    profit = F.col("revenue") - F.col("cogs")

    def total(value: Column, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, value)), F.lit(0)).cast("double")

    path = new_work_dir(spark, "margin_slices")
    lines.where(is_before | is_after).join(F.broadcast(geo.select("geo_id", "region")), "geo_id", "left").groupBy(*SLICED_BY).agg(
        total(F.col("revenue"), is_before).alias("r0"), total(profit, is_before).alias("p0"),
        total(F.col("revenue"), is_after).alias("r1"), total(profit, is_after).alias("p1"),
    ).write.parquet(path)
    # As many rows as there are combinations of product, channel and region, whatever the number of lines.
    left = spark.read.parquet(path)
    sums = [F.sum(c).alias(c) for c in ("r0", "p0", "r1", "p1")]
    all_sums = left.agg(*sums).first()
    if not all_sums.r0 or not all_sums.r1:
        return spark.createDataFrame([], _DRIVERS_SCHEMA)
    margin = all_sums.p0 / all_sums.r0
    effect = 100 * ((F.col("p1") - margin * F.col("r1")) / all_sums.r1 - (F.col("p0") - margin * F.col("r0")) / all_sums.r0)
    weight = F.col("r0") / all_sums.r0 + F.col("r1") / all_sums.r1

    def row(rank: int | None, fixed: list[str], s) -> tuple:
        margins = [round(100 * p / r, 2) if r else None for p, r in ((s.p0, s.r0), (s.p1, s.r1))]
        keys = [s[d] if d in fixed else None for d in SLICED_BY]
        return (rank, " + ".join(fixed) or "everything else", *keys, s.r0, s.r1, *margins, round(s.effect, 4))

    found = []
    while len(found) < most:
        rest = left.agg(F.sum(effect).alias("effect"), F.sum(weight).alias("weight")).first()
        if not rest.weight:
            break
        slices = left.cube(*SLICED_BY).agg(*sums, F.grouping_id().alias("free")).where("free < 7").withColumns({"effect": effect, "weight": weight})
        excess = F.abs(F.col("effect") - rest.effect * F.col("weight") / rest.weight)
        top = slices.where(excess >= least_points).orderBy(excess.desc(), F.bit_count("free").desc(), *SLICED_BY).first()
        if top is None:
            break
        fixed = [d for i, d in enumerate(SLICED_BY) if not top.free >> (2 - i) & 1]
        found.append(row(len(found) + 1, fixed, top))
        inside = F.lit(True)
        for d in fixed:
            inside &= F.col(d).eqNullSafe(F.lit(top[d]))
        left = left.where(~inside)
    others = left.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("r0", "p0", "r1", "p1")]).withColumn("effect", effect)
    found.append(row(None, [], others.first()))
    return spark.createDataFrame(found, _DRIVERS_SCHEMA.replace("decimal(18,2)", "double")).withColumns(
        {c: F.col(c).cast(MONEY) for c in ("revenue_before", "revenue_after")})


FACTORS = ("region", "channel", "ring_model")


def churn_cells(at_risk: DataFrame, members: DataFrame) -> DataFrame:
    """Tenure periods at risk and cancels per band of the churn curve and combination of factor levels.

    ``at_risk`` has ``customer_id, last_at_risk, cancel_period`` per member, ``members`` the factors.
    """
    bands = at_risk.sparkSession.createDataFrame([b[:3] for b in ASSUMED_CHURN_BANDS], "band string, lo int, hi int")
    hi = F.coalesce("hi", F.lit(2**31 - 1))
    # Five bands: each member gives at most five rows.
    spans = at_risk.join(members, "customer_id", "left").join(F.broadcast(bands), F.col("last_at_risk") >= F.col("lo"))
    return spans.groupBy("band", *FACTORS).agg(
        F.sum(F.least("last_at_risk", hi) - F.col("lo") + 1).cast("bigint").alias("at_risk"),
        F.count_if(F.col("cancel_period").between(F.col("lo"), hi)).alias("cancels"),
    )


def churn_drivers(at_risk: DataFrame, members: DataFrame) -> DataFrame:
    """How each region, channel and ring model raises or lowers the odds that a member cancels.

    The log-odds of a cancel in a tenure period are a constant of its band plus one effect per factor.
    The estimates maximise the log-likelihood minus half the sum of squared effects, which makes them
    unique. They are found in Newton steps: tasks sum the slopes and curvatures of their rows, and
    the driver solves for as many unknowns as there are levels. Bands where nobody or everybody
    cancels say nothing and are left out. Returns ``factor, level, at_risk, cancels, odds_ratio``.
    """
    spark = at_risk.sparkSession
    path = new_work_dir(spark, "churn_cells")
    churn_cells(at_risk, members).write.parquet(path)
    cells = spark.read.parquet(path)
    telling = cells.groupBy("band").agg(F.sum("at_risk").alias("n"), F.sum("cancels").alias("c")).where("c > 0 AND c < n").collect()
    cells = cells.where(F.col("band").isin([b.band for b in telling]))
    by_level = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("level")) for f in FACTORS])).alias("of")
    # One row per level of the lookups.
    levels = cells.select(by_level, "at_risk", "cancels").groupBy("of.factor", "of.level").agg(
        F.sum("at_risk").alias("at_risk"), F.sum("cancels").alias("cancels")).collect()
    place = {("band", b.band): i for i, b in enumerate(telling)}
    place |= {(r.factor, r.level): len(telling) + i for i, r in enumerate(levels)}
    size, constants = len(place), len(telling)

    def slopes(estimate: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Log-likelihood with its first and second derivatives, summed over all cells."""

        def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((size + 1, size))
            for batch in batches:
                design = np.zeros((len(batch), size))
                for factor in ("band", *FACTORS):
                    design[np.arange(len(batch)), [place[factor, None if pd.isna(v) else v] for v in batch[factor]]] = 1
                n, c, odds = batch["at_risk"].to_numpy(), batch["cancels"].to_numpy(), design @ estimate
                chance = 1 / (1 + np.exp(-odds))
                total[0] += design.T @ (c - n * chance)
                total[1:] += design.T @ (design * (n * chance * (1 - chance))[:, None])
                yield pd.DataFrame({"i": [-1], "j": [0], "value": [float((c * odds - n * np.logaddexp(0, odds)).sum())]})
            i, j = np.indices(total.shape)
            yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "value": total.ravel()})

        total = np.zeros((size + 2, size))
        for r in cells.mapInPandas(summed, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
            total[r.i + 1, r.j] = r.value
        return total[0, 0], total[1], total[2:]

    shrunk = np.arange(size) >= constants
    estimate = np.array([np.log(b.c / (b.n - b.c)) for b in telling] + [0.0] * len(levels))
    worth, step = -np.inf, np.zeros(size)
    for _ in range(60):
        likelihood, slope, curve = slopes(estimate)
        value = likelihood - (estimate[shrunk] ** 2).sum() / 2
        if value < worth - 1e-9 * abs(worth):  # went too far: back by half
            step = step / 2
            estimate = estimate - step
            continue
        worth, step = value, np.linalg.solve(curve + np.diag(shrunk * 1.0), slope - shrunk * estimate)
        if np.abs(step).max(initial=0) < 1e-7:
            break
        estimate = estimate + step
    rows = [(r.factor, r.level, r.at_risk, r.cancels, float(np.exp(estimate[place[r.factor, r.level]]))) for r in levels]
    return spark.createDataFrame(rows, "factor string, level string, at_risk bigint, cancels bigint, odds_ratio double")
