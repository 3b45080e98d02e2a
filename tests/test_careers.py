"""Career paths and yearly carry-over against plain counts, and summaries of large groups."""

import collections
import itertools
import random

from pyspark.sql import functions as F

from cohortlens.operators.sequences import frequent_paths
from cohortlens.operators.summaries import add_members, overlaps
from cohortlens.plans import career_jobs as cj
from cohortlens.sources.tables import load


def _contained(sequence):
    return {path for n in range(2, len(sequence) + 1) for path in itertools.combinations(sequence, n)}


def test_paths_match_all_subsequences(spark):
    rng = random.Random(4)
    careers = {i: [k for k, _ in itertools.groupby(rng.choices("ABCDE", k=rng.randrange(1, 9)))] for i in range(60)}
    long = [k for k, _ in itertools.groupby(rng.choices("ABCDEF", k=900))]
    counts = collections.Counter(p for c in careers.values() for p in _contained(c))
    rows = [(i, n + 1, s) for i, c in (careers | {99: long}).items() for n, s in enumerate(c)]
    got = frequent_paths(spark.createDataFrame(rows, "id long, place long, stage string"), "id", "place", "stage", 3, block=50)

    def in_long(path):
        rest = iter(long)
        return all(s in rest for s in path)

    want = {p: n + in_long(p) for p, n in counts.items() if n + in_long(p) >= 3}
    assert {tuple(r["path"]): r["entities"] for r in got.collect()} == want


def test_paths_of_the_terms(spark, sf001, odd):
    for folder in (sf001, odd):
        careers = collections.defaultdict(list)
        terms = {r["term_id"]: r for r in load(spark, folder, "legislators_terms").collect()}
        for r in sorted(terms.values(), key=lambda r: (r["term_start"], r["term_id"])):
            office = (r["term_type"] or "").strip(" ").lower()
            if office in ("rep", "sen") and r["state"] is not None and r["party"] is not None:
                stage = f"{office} {r['state'].strip(' ').upper()} {r['party'].strip(' ')}"
                if careers[r["id_bioguide"]][-1:] != [stage]:
                    careers[r["id_bioguide"]].append(stage)
        careers = {k: v for k, v in careers.items() if v}
        least = max(2, -(-5 * len(careers) // 10_000))
        counts = collections.Counter(p for c in careers.values() if len(c) < 12 for p in _contained(c))
        for long in (c for c in careers.values() if len(c) >= 12):
            for path in counts:
                rest = iter(long)
                counts[path] += all(s in rest for s in path)
        want = {" > ".join(p): (n, n / len(careers)) for p, n in counts.items() if n >= least}
        assert {r[0]: (r[1], r[2]) for r in cj.usual_career_paths(spark, folder).collect()} == want


def test_stages_of_terms_with_missing_and_repeated_values(spark):
    rows = [  # made up for the test
        (1, "a", None, "rep", "CA", "Harbor"), (2, "a", "2000-01-03", "rep", "CA", "Harbor"), (3, "a", "2001-01-03", "rep", "NY", "Harbor"),
        (3, "a", "2001-01-03", "rep", "NY", "Harbor"), (4, None, "2001-01-03", "rep", "NY", "Harbor"), (5, "b", "2000-01-03", "rep", None, "Harbor"),
        (6, "b", "2001-01-03", "sen", "CA", "Harbor"), (7, "b", "2001-06-01", " SEN", "ca", "Harbor "), (8, "b", "2003-01-03", "rep", "CA", "Harbor"),
    ]
    schema = "term_id long, id_bioguide string, start string, term_type string, state string, party string"
    terms = spark.createDataFrame(rows, schema).withColumn("term_start", F.to_date("start"))
    want = {("a", 1, "rep NY Harbor"), ("b", 1, "sen CA Harbor"), ("b", 2, "rep CA Harbor")}
    assert {tuple(r) for r in cj.career_stages(terms).collect()} == want


def test_carryover_is_exact_for_small_groups(spark, odd, tmp_path):
    serving = collections.defaultdict(set)
    for r in load(spark, odd, "legislators_terms").collect():
        if r["term_end"] is not None and r["term_start"] is not None:
            for year in range(max(r["term_start"].year, 1770), min(r["term_end"].year, 2023) + 1):
                if (year, 12, 31) <= r["term_end"].timetuple()[:3]:
                    serving[year].add(r["id_bioguide"])
    want = {(a, b): (len(serving[a]), len(serving[a] & serving[b])) for a, b in itertools.combinations(sorted(serving), 2)}
    for _ in range(2):  # adding the same terms again changes nothing
        got = cj.yearly_carryover(spark, odd, f"{tmp_path}/summaries").collect()
        assert {(r[0], r[1]): (r[2], r[3]) for r in got} == want


def test_summaries_do_not_depend_on_deliveries(spark, tmp_path):
    years = F.explode(F.sequence(F.expr("cast(id div 20000 as int)"), F.lit(2))).alias("year")
    members = spark.range(60_000).select(years, F.concat(F.lit("m"), "id").alias("id"), (F.col("id") % 3).alias("part"))
    add_members(members, "year", "id", f"{tmp_path}/whole")
    for part in (2, 0, 1, 0):
        split = add_members(members.where(F.col("part") == part), "year", "id", f"{tmp_path}/parts")
    whole = add_members(members.limit(0), "year", "id", f"{tmp_path}/whole")
    got = sorted(map(tuple, overlaps(split, "year", 3).collect()))
    assert got == sorted(map(tuple, overlaps(whole, "year", 3).collect()))
    # Years 0, 1 and 2 have 20,000, 40,000 and 60,000 members, and each has those of the year before.
    for year, later, n, shared in got:
        assert abs(n / (20_000 * (year + 1)) - 1) < 0.05 and abs(shared - 20_000 * (year + 1)) < 0.05 * 20_000 * (later + 1)
