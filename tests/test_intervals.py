"""The bucketed per-entity scans against plain Python enumerations.

Rows are random, with one hot entity holding a third of them, and include equal starts,
touching ends and intervals spanning many year buckets.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.intervals import merge_intervals, neighbours, overlap_summary, previous_row

BASE = dt.date(1990, 1, 1)


def make_rows(seed, n=400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        who = "hot" if i % 3 == 0 else f"e{rng.randrange(25)}"
        start = BASE + dt.timedelta(days=rng.randrange(0, 9000))
        if rng.random() < 0.1 and rows:
            start = rows[-1][2]
        length = rng.choice([0, 1, 30, 400, 700, 2500])
        rows.append((i, who, start, start + dt.timedelta(days=length), rng.choice(["A", "B", None])))
    return rows


@pytest.fixture(scope="module", params=[1, 2, 3])
def case(request, spark):
    rows = make_rows(request.param)
    df = spark.createDataFrame(rows, "tie long, who string, s date, e date, tag string")
    return rows, df


def test_overlap_summary(case):
    rows, df = case
    got = {r["who"]: (r["overlapping_pairs"], r["max_concurrent"]) for r in overlap_summary(df, ["who"], "s", "e", "tie").collect()}
    by = {}
    for r in rows:
        by.setdefault(r[1], []).append(r)
    for who, rs in by.items():
        pairs = sum(1 for a in rs for b in rs if a[0] < b[0] and a[2] <= b[3] and b[2] <= a[3])
        days = {r[2] for r in rs}
        most = max(sum(1 for r in rs if r[2] <= d <= r[3]) for d in days)
        assert got[who] == (pairs, most), who


def test_merge_intervals(case):
    rows, df = case
    got = sorted(tuple(r) for r in merge_intervals(df, ["who"], "s", "e").collect())
    by = {}
    for r in rows:
        by.setdefault(r[1], []).append(r)
    want = []
    for who, rs in by.items():
        spells = []
        for _, _, start, end, _ in sorted(rs, key=lambda r: r[2]):
            if spells and start <= spells[-1][1] + dt.timedelta(days=1):
                spells[-1] = [spells[-1][0], max(end, spells[-1][1]), spells[-1][2] + 1]
            else:
                spells.append([start, end, 1])
        want += [(who, i, *spell) for i, spell in enumerate(spells, 1)]
    assert got == sorted(want)


def test_previous_row(case):
    rows, df = case
    bucketed = df.withColumn("b", F.year("s"))
    got = {r["tie"]: (r["prev_tag"], r["prev_exists"]) for r in previous_row(bucketed, ["who"], "b", ["s", "tie"], ["tag"]).collect()}
    by = {}
    for r in rows:
        by.setdefault(r[1], []).append(r)
    for rs in by.values():
        rs.sort(key=lambda r: (r[2], r[0]))
        assert got[rs[0][0]] == (None, False)
        for prev, cur in zip(rs, rs[1:]):
            assert got[cur[0]] == (prev[4], True)


def test_neighbours(case):
    rows, df = case
    found = neighbours(df.withColumn("b", F.year("s")), ["who"], "b", ["s", "tie"], before=["e", "tag"], after=["s", "tag"])
    got = {r["tie"]: (r["rows_before"], r["first_s"], r["prev_e"], r["prev_tag"], r["next_s"], r["next_tag"]) for r in found.collect()}
    by = {}
    for r in rows:
        by.setdefault(r[1], []).append(r)
    none = (None,) * 5
    want = {}
    for rs in by.values():
        rs.sort(key=lambda r: (r[2], r[0]))
        for i, (prev, cur, after) in enumerate(zip([none, *rs], rs, [*rs[1:], none])):
            want[cur[0]] = (i, rs[0][2], prev[3], prev[4], after[2], after[4])
    assert got == want
