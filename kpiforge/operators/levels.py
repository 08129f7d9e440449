"""Periods of steady level in the failure counts of data controls."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.operators.controls import controls_history


def steady_periods(values: np.ndarray, price: float) -> list[int]:
    """First positions of the consecutive periods into which ``values`` are cut.

    The sum of squared differences from each period's mean, plus ``price`` per period, is as small as
    possible; of equal sums the one with fewer periods is taken. Found exactly, the best cut of the
    first values being part of the best cut of more.
    """
    n = len(values)
    sums = np.concatenate(([0.0], np.cumsum(values)))
    squares = np.concatenate(([0.0], np.cumsum(values**2)))
    cost, periods, start = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    for end in range(1, n + 1):
        size = end - np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / size
        # Sums that differ by rounding only are equal.
        total = np.round(cost[:end] + np.maximum(spread, 0) + price, 9)
        start[end] = np.lexsort((periods[:end], total))[0]
        cost[end], periods[end] = total[start[end]], periods[start[end]] + 1
    cuts, end = [], n
    while end:
        end = int(start[end])
        cuts.append(end)
    return cuts[::-1]


def control_failure_levels(reports: DataFrame, price: float = 1.0) -> DataFrame:
    """One row per control and period of steady failures: ``control_name, from_week, to_week, weeks, level``.

    A control's failures count by the median of each week (Monday to Sunday), on a logarithmic scale, so
    that a period ends where failures change by a factor. ``reports`` are stored control reports as
    :func:`controls_history` takes them; those that couldn't run count nowhere.
    """
    weekly = (
        controls_history(reports).where("failures IS NOT NULL")
        .groupBy("control_name", F.date_trunc("week", "reported_at").cast("date").alias("week"))
        .agg(F.log1p(F.median("failures")).alias("value"))
    )

    def cut(weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values("week", ignore_index=True)
        values = weeks["value"].to_numpy()
        cuts = steady_periods(values, price)
        spans = list(zip(cuts, [*cuts[1:], len(values)], strict=True))
        return pd.DataFrame({
            "control_name": weeks["control_name"][0],
            "from_week": [weeks["week"][a] for a, _ in spans],
            "to_week": [weeks["week"][b - 1] for _, b in spans],
            "weeks": [b - a for a, b in spans],
            "level": [float(np.expm1(values[a:b].mean())) for a, b in spans],
        })

    # A control has one row a week by now, so its group stays small however many builds there are.
    return weekly.groupBy("control_name").applyInPandas(
        cut, "control_name string, from_week date, to_week date, weeks bigint, level double")
