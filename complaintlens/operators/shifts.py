"""Lasting changes of a product's monthly complaints."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame


def best_cuts(values: list[int], shortest: int = 12, penalty: float = 3.0) -> list[int]:
    """Where to cut a series into stretches of steady level; each position starts a stretch.

    A division costs the squared distances of the values from their stretch's mean, and for
    every cut ``penalty`` times the logarithm of the length times the noise, which is half the
    mean squared step from value to value.  Of equal costs the one with fewer cuts is best,
    then the one with the earlier cut.
    """
    n = len(values)
    if n < 2 * shortest:
        return []
    sums, squares = [0], [0]
    for v in values:
        sums.append(sums[-1] + v)
        squares.append(squares[-1] + v * v)

    def spread(a: int, b: int) -> float:
        return ((b - a) * (squares[b] - squares[a]) - (sums[b] - sums[a]) ** 2) / (b - a)

    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2
    close = lambda cost: cost * (1 + 1e-9)
    # Cost and cuts of the best division of everything from a position on, for each number of cuts.
    tails = {a: (spread(a, n), []) for a in range(n - shortest + 1)}
    best = tails[0]
    for k in range(1, n // shortest):
        longer = {}
        for a in range(n - (k + 1) * shortest + 1):
            options = [(spread(a, b) + tails[b][0], b) for b in range(a + shortest, n - k * shortest + 1)]
            least = close(min(options)[0])
            cost, b = next(o for o in options if o[0] <= least)
            longer[a] = cost, [b, *tails[b][1]]
        tails = longer
        cost = tails[0][0] + penalty * math.log(n) * noise * k
        if close(cost) < best[0]:
            best = cost, tails[0][1]
    return best[1]


def level_shifts(report: DataFrame) -> DataFrame:
    """Months in which a product's complaints moved to a new level, with the levels around them.

    ``report`` has product, month and actual, one row per product and month; a product is one
    short series.
    """

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month")
        values = [int(v) for v in rows["actual"]]
        cuts = best_cuts(values)
        bounds = [0, *cuts, len(values)]
        levels = [sum(values[a:b]) / (b - a) for a, b in zip(bounds, bounds[1:])]
        return rows.iloc[cuts][["product", "month"]].assign(level_before=levels[:-1], level_after=levels[1:])

    return report.select("product", "month", "actual").groupBy("product").applyInPandas(
        shifts, "product string, month date, level_before double, level_after double"
    )
