"""Records of one person found without shared ids."""

import random

from pyspark.sql import functions as F

from cohortlens.operators.matching import match_pairs
from cohortlens.plans import table_jobs as tj
from cohortlens.sources.tables import load


def test_found_pairs_share_the_hidden_id(spark, sf001):
    people = load(spark, sf001, "legislators").dropDuplicates(["id_bioguide"]).select("id_bioguide", "id_govtrack")
    hidden = {r[0]: r[1] for r in people.collect()}
    by_id = {}
    for k, v in hidden.items():
        by_id.setdefault(v, []).append(k)
    want = {(a, b) for v, ids in by_id.items() if v is not None for a in ids for b in ids if a < b}
    got = {(r[0], r[1]) for r in tj.match_legislators_without_ids(spark, sf001).collect()}
    both = [p for p in got if hidden[p[0]] is not None and hidden[p[1]] is not None]
    assert all(a < b for a, b in got)
    assert len(want & got) >= 0.9 * len(want)
    assert sum(hidden[a] == hidden[b] for a, b in both) >= 0.95 * len(both)


def test_rare_names_tell_more_than_common_ones(spark):
    # Made-up people: half of all bear one of five names. Thirty are filed twice.
    rng = random.Random(8)
    name = lambda i: f"common{i % 5}" if i % 2 else f"rare{i}"
    rows = [(i, name(i), name(rng.randrange(3000)), str(rng.randrange(9000)), rng.choice("mf")) for i in range(3000)]
    rows += [(5000 + i, *rows[i][1:]) for i in range(30)]
    rows += [(6000, "rare0", rows[0][2], None, None), (6001, "common1", "common3", None, None), (6002, None, None, None, None)]
    people = spark.createDataFrame(rows, "id long, last string, first string, born string, gender string")
    blocks = [("last", "first"), ("last", "born"), ("first", "born")]
    got = {(r[0], r[1]): r[2] for r in match_pairs(people, "id", ["last", "first", "born", "gender"], blocks).collect()}
    found = {p for p, chance in got.items() if chance >= 0.5}
    assert len(found & {(i, 5000 + i) for i in range(30)}) >= 29
    assert (0, 6000) in found and not any(6001 in p or 6002 in p for p in found)
    assert len(found) <= 34
    assert match_pairs(people.where(F.col("id") < 0), "id", ["last"], [("last",)]).count() == 0
