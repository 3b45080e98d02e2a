"""Retention of persons against a plain enumeration of the same tables."""

import datetime as dt
from collections import defaultdict

import pytest

from cohortlens.plans import table_jobs as tj
from cohortlens.plans.common import legislators, terms


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_retention_by_person(spark, request, tables, scratch_dir):
    folder = request.getfixturevalue(tables)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    ids = set()
    for r in legislators(spark, folder).select("id_bioguide", "id_govtrack", "id_icpsr").distinct().collect():
        ids.add(r[0])
        for link in (("g", r[1]), ("i", r[2])):
            if link[1] is not None:
                parent[find(link)] = find(("id", r[0]))
    served, first = defaultdict(set), {}
    for r in terms(spark, folder).distinct().collect():
        kind = (r["term_type"] or "").strip(" ").lower()
        ok = r["term_end"] and r["term_start"] <= r["term_end"] <= dt.date(2100, 12, 31)
        if not ok or kind not in ("rep", "sen") or r["id_bioguide"] not in ids:
            continue
        who = find(("id", r["id_bioguide"]))
        first[who] = min(first.get(who, r["term_start"]), r["term_start"])
        years = [y for y in range(max(r["term_start"].year, 1770), min(r["term_end"].year, 2023) + 1) if dt.date(y, 12, 31) <= r["term_end"]]
        served[who].update(years or [None])
    cells = defaultdict(int)
    for who, years in served.items():
        start = first[who].year
        for period in {0 if y is None else y - start for y in years}:
            cells[(start - 1) // 100 + 1, period] += 1
    got = tj.retention_by_person(spark, folder, f"{scratch_dir}/persons_{tables}")
    assert {(r["first_century"], r["period"]): r["cohort_retained"] for r in got.collect()} == dict(cells)
