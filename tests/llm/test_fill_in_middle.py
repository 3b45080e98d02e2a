"""Rearranged texts against string slicing, and back again."""

import hashlib
import re

from cohortlens.llm import fill_in_middle as fim

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [None, "", " ", "a", "one two  three\n", " é ß x\x1c y\t", "holds <S> itself", "\n\n", "long " * 30_000, "<P", "ends with <"]


def expected(id, text):
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if id is None else id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    p, m, s = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    form = "spm" if h[3] % 100 < 80 else "psm"
    return len(tokens), form, len(p), len(m), f"<P>{p}<S>{s}<M>{m}" if form == "psm" else f"<S>{s}<P>{p}<M>{m}"


def test_every_form_matches_slicing_and_comes_back(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "kept") for i in range(220)] + [(3, "repeated", None), (3, "repeated", None), (None, "no id here", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fim string")
    out = fim.rearrange_documents(docs)
    assert out.columns == docs.columns
    got = out.withColumn("back", fim.restored(out["fim.output"], out["fim.form"])).collect()
    assert len(got) == len(rows) and {r["fim"]["form"] for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert tuple(r["fim"]) == expected(r["doc_id"], r["text"] or "")
        assert r["back"] == (r["text"] or "")
    assert fim.rearrange_documents(docs.limit(0)).count() == 0
