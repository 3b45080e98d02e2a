"""Breaks in the level of a series: the cheapest cut into runs with a mean of their own."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame


def cheapest_runs(values: Sequence[int], weight: float = 3.0) -> list[int]:
    """Where the runs of the cheapest cut start. A cut costs the squared differences from each
    run's mean and, for every run after the first, ``weight * ln(n)`` times the series' noise:
    half the mean squared difference between neighbours. Of equally cheap cuts that with the
    fewest runs counts, then the one whose first differing run starts earlier.

    The best cut up to each place is extended by every possible last run, so that all cuts are
    covered in quadratic time. Fractions keep ties exact."""
    n = len(values)
    if n < 2:
        return [0] * n
    noise = Fraction(sum((int(b) - int(a)) ** 2 for a, b in zip(values, values[1:])), 2 * (n - 1))
    price = Fraction(weight * math.log(n)) * noise
    sums, squares = [0], [0]
    for v in map(int, values):
        sums.append(sums[-1] + v)
        squares.append(squares[-1] + v * v)
    best: list[tuple] = [(-price, 0, ())]
    for end in range(1, n + 1):
        options = []
        for start in range(end):
            cost, runs, starts = best[start]
            spread = squares[end] - squares[start] - Fraction((sums[end] - sums[start]) ** 2, end - start)
            options.append((cost + price + spread, runs + 1, (*starts, start)))
        best.append(min(options))
    return list(best[n][2])


def level_runs(series: DataFrame, key: str, at: str, value: str, weight: float = 3.0) -> DataFrame:
    """``(key, first, last, mean, change)`` per run of each series of ``series``, whose rows are
    one whole number per key and place. A series is cut in one task; its length is that of the
    calendar, not of the data behind it."""
    kinds = {f.name: f.dataType.simpleString() for f in series.schema.fields}

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(at, ignore_index=True)
        starts = cheapest_runs(rows[value].tolist(), weight)
        ends = [*starts[1:], len(rows)]
        means = pd.Series([rows[value][a:b].sum() / (b - a) for a, b in zip(starts, ends)])
        places = [[rows[at][a], rows[at][b - 1]] for a, b in zip(starts, ends)]
        return pd.DataFrame({key: rows[key][0], "first": [p[0] for p in places], "last": [p[1] for p in places], "mean": means, "change": means.diff()})

    schema = f"{key} {kinds[key]}, first {kinds[at]}, last {kinds[at]}, mean double, change double"
    found = series.select(key, at, value).groupBy(key).applyInPandas(cut, schema)
    return found.replace(float("nan"), None, ["change"])
