"""Identity components against a plain union-find over the same legislator records."""

import pytest

from cohortlens.operators import graph
from cohortlens.operators.graph import link_components
from cohortlens.plans import table_jobs as tj
from cohortlens.plans.common import legislators


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_components_match_union_find(spark, folder_name):
    from conftest import DATA_DIR

    folder = f"{DATA_DIR}/{folder_name}"
    rows = legislators(spark, folder).select("id_bioguide", "id_govtrack", "id_icpsr").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_by = {}
    for r in rows:
        find(("id", r["id_bioguide"]))
        for kind in ("id_govtrack", "id_icpsr"):
            if r[kind] is not None:
                key = (kind, r[kind])
                if key in first_by:
                    union(("id", first_by[key]), ("id", r["id_bioguide"]))
                else:
                    first_by[key] = r["id_bioguide"]
    members = {}
    for r in rows:
        members.setdefault(find(("id", r["id_bioguide"])), set()).add(r["id_bioguide"])
    want = {i: (min(ms), len(ms)) for ms in members.values() for i in ms}
    got = {r["id_bioguide"]: (r["person_id"], r["component_size"]) for r in tj.legislator_identity_components(spark, folder).collect()}
    assert got == want


def test_long_chain_resolves(spark):
    links = spark.range(999).selectExpr("(id * 7919) % 100003 as a", "((id + 1) * 7919) % 100003 as b")
    found = link_components(links, "a", "b").collect()
    assert len(found) == 1000 and {r["component"] for r in found} == {0}


def test_groups_of_one_are_not_kept(spark, monkeypatch):
    kept, checkpointed = [], graph.checkpointed
    monkeypatch.setattr(graph, "checkpointed", lambda df: kept.append(checkpointed(df)) or kept[-1])
    nodes = spark.createDataFrame([(i,) for i in range(5)], "node int")
    groups = spark.createDataFrame([("a", 0), ("a", 1), ("b", 2), ("c", 3), ("c", 3)], "team string, node int")
    assert sorted(map(tuple, graph.connected_components(nodes, groups, "node", "team").collect())) == [(0, 0), (1, 0), (2, 2), (3, 3), (4, 4)]
    assert [tuple(r) for df in kept if df.columns == ["team", "_first"] for r in df.collect()] == [("a", 0)]
