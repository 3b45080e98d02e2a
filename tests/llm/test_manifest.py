"""The manifest against a tree built in plain Python, and what it tells about changed rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cohortlens.llm.manifest import WIDTH, folded_root, leaf_digest, manifest, proof_digest

FIELDS = ["doc_id", "lang", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][i : i + 2])) for i in range(0, len(out[-1]), 2)])
    return out


def siblings(tree, i):
    for level in tree[:-1]:
        yield level[i ^ 1] if i ^ 1 < len(level) else ""
        i //= 2


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


@pytest.fixture(scope="module")
def rows():
    made = [(i, "en", f"text {i}") for i in range(2 * WIDTH + 3)] + [(5000 + i, "é", "x") for i in range(5)]
    return made + [(6000, None, "é"), (None, "z", None), (6001, "z", ""), (6001, "z", ""), (6001, "z", "other"), (7000, "", "x" * 100_000)]


def test_matches_a_plain_tree(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("leaf", F.lit("clashing name"))
    made = manifest(docs.repartition(5), FIELDS)
    got = sorted((tuple(r) for r in made.select("leaf", "subroot", "root", proof_digest(F.col("path"))).collect()))
    by = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        by.setdefault(r[1], []).append(leaf(r))
    groups = sorted(by, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels(by[g]) for g in groups}
    top = levels([trees[g][-1][0] for g in groups])
    want = [
        (digest, trees[g][-1][0], top[-1][0], sha("".join([*siblings(trees[g], i), *siblings(top, n)])))
        for n, g in enumerate(groups)
        for i, digest in enumerate(by[g])
    ]
    assert got == sorted(want)


def test_only_changed_rows_miss_the_root(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    changed = F.when(F.col("doc_id") % 9 == 0, F.concat("text", F.lit(" "))).otherwise(F.col("text"))
    docs = docs.withColumn("received", leaf_digest([F.col("doc_id"), F.col("lang"), changed]))
    made = manifest(docs, FIELDS, carry=["received"]).withColumn("same", folded_root(F.col("received"), F.col("path")) == F.col("root"))
    for r in made.collect():
        assert r["same"] == (r["doc_id"] is None or r["doc_id"] % 9 != 0)


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, "en", "a")], "doc_id long, lang string, text string")
    one = manifest(docs, FIELDS).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["path"] == []
    assert manifest(docs.limit(0), FIELDS).count() == 0
