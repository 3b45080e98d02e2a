"""Held-out accuracy of the toxicity score on made-up texts, and odd rows."""

import random

import numpy as np

from cohortlens.llm import toxicity

# Made-up insults; a misspelling of each is never seen in training.
INSULTS = {"grumbleface": "grumblefacce", "snotwhistle": "snotwhisstle", "blockhead": "blokhead"}
PLAIN = "river stone cloud lamp green seven walks under bright paper window garden winter bread".split()


def text(rng, insults):
    words = [rng.choice(PLAIN) + rng.choice("aeiou") for _ in range(rng.randrange(30, 120))]
    for _ in range(3 if insults else 0):
        words[rng.randrange(len(words))] = rng.choice(insults)
    return " ".join(words).capitalize() + "."


def test_finds_insults_and_their_misspellings(spark):
    rng = random.Random(3)
    make = lambda words, n: [(text(rng, words if i % 4 == 0 else []), int(i % 4 == 0)) for i in range(n)]
    known = make(list(INSULTS), 600)
    rows = [(i, *r) for i, r in enumerate(known + make(list(INSULTS), 200) + make(list(INSULTS.values()), 200))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    sample = toxicity.labelled_sample(docs, docs.where("doc_id < 600"), "doc_id", "text", "toxic")
    assert sorted(map(tuple, sample)) == sorted(known)
    model = toxicity.train(sample)
    got = docs.where("doc_id >= 600").select("toxic", toxicity.toxicity(docs.text, model).alias("score")).collect()
    right = np.array([(r["score"] >= 0.7) == bool(r["toxic"]) for r in got])
    assert right[:200].mean() > 0.97 and right[200:].mean() > 0.9


def test_sample_is_bounded_and_counts_an_id_once(spark):
    docs = spark.createDataFrame([(i // 2, "x" * 10) for i in range(200)] + [(None, "y")], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic", "'clash' as text")
    draw = lambda **k: toxicity.labelled_sample(docs, labels, "doc_id", "text", "toxic", **k)
    assert len(draw()) == 100 and len(draw(max_documents=7)) == 7 and len(draw(max_chars=95)) == 9


def test_odd_texts_have_a_score(spark):
    model = toxicity.train([("bad snotwhistle", 1), ("good day", 0)] * 20)
    rows = [(None,), ("",), ("!?",), ("a",), ("snotwhistle " * 40_000,)]
    got = [r[0] for r in spark.createDataFrame(rows, "text string").select(toxicity.toxicity(toxicity.F.col("text"), model)).collect()]
    assert got[0] == got[1] == got[2] and 0 < got[0] < 0.7 < got[4] <= 1
    assert toxicity.train([]).score("a", np.zeros(1 << toxicity.BITS)) < 0.01
