"""The cheapest cut of a series against trying every cut, ties included."""

import itertools
import math
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.operators.breaks import cheapest_runs, level_runs


def by_trying_all(values):
    n = len(values)
    noise = Fraction(sum((b - a) ** 2 for a, b in zip(values, values[1:])), 2 * (n - 1))
    price = Fraction(3 * math.log(n)) * noise
    best = []
    for size in range(n):
        for cuts in itertools.combinations(range(1, n), size):
            runs = [values[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
            spread = sum(sum(x * x for x in r) - Fraction(sum(r) ** 2, len(r)) for r in runs)
            best.append((spread + size * price, size, [0, *cuts]))
    return min(best)[2]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2, 50]), min_size=2, max_size=9))
def test_finds_the_cheapest_cut(values):
    assert cheapest_runs(values) == by_trying_all(values)


def test_runs_of_several_series(spark):
    rows = [("a", i, 5 if i < 20 else 90) for i in range(40)] + [("b", i, 7) for i in range(10)] + [("c", 1, 3)]
    got = {(r[0], r[1]): tuple(r[2:]) for r in level_runs(spark.createDataFrame(rows, "k string, at int, n long"), "k", "at", "n").collect()}
    assert got == {("a", 0): (19, 5.0, None), ("a", 20): (39, 90.0, 85.0), ("b", 0): (9, 7.0, None), ("c", 1): (1, 3.0, None)}
