"""All stages of the corpus pipeline over small tables."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, removed string, fingerprint string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("the of and to in a is that river stone cloud lamp green seven walks".split()) + str(rng.randrange(30)) for _ in range(n))


def test_stages_over_odd_rows(spark, tmp_path):
    # Made-up texts; two of the columns have names that the stages use themselves.
    passage = prose(50, 80)
    texts = {1: prose(1, 300), 2: prose(1, 300), 3: None, 4: "", 5: "too short", 6: "same words " * 400, 7: prose(7, 60_000)}
    texts |= {8: f"{prose(8, 200)} {passage}", 9: f"{passage} {prose(9, 200)}"}
    rows = [(i, t, "en" if i % 2 else None, "x", len(t or ""), "kept", None) for i, t in texts.items()]
    spark.createDataFrame(rows + rows[:1], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        left.append(sorted(r["doc_id"] for r in docs.collect()))
    assert left == [[1, 1, 2, 7, 8, 9], [1, 7, 8, 9], [1, 7, 8, 9]]
    kept = {r["doc_id"]: r for r in docs.collect()}
    assert kept[8]["text"] == texts[8] and len(kept[9]["text"].split()) < 220 and kept[9]["n_chars"] == len(kept[9]["text"])
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == {1, 7, 8, 9}
    assert sum(r["length"] for r in packed if r["doc_id"] == 7) > 60_000


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
