"""Corpus jobs against plain versions over small rows, odd ones included."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm import bpe, chat, packing, passages, quality, simhash, token_counts, url_filter, vectors, warc

SCHEMA = "doc_id long, text string, lang string, fingerprint string"
WORDS = "the of and to in a is that river stone cloud lamp green seven walks under bright paper".split()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "."]) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    passage = prose(99, 70)
    rows = [(i, prose(i, 120), "en", "x") for i in range(8)]
    rows += [(20, prose(1, 120), "en", "x"), (20, prose(1, 120), "en", "x"), (21, None, None, None), (22, "", "en", None)]
    rows += [(23, f"{prose(31, 30)} {passage} {prose(32, 30)}", "en", "x"), (24, f"{prose(33, 9)} {passage}", None, "x")]
    rows += [(25, "Don't STOP é ΑΣ <|endoftext|> 'll  \n\n x" * 3, "fr", "x"), (26, "la " * 9000, "fr", "x"), (None, "one", "en", "x")]
    return spark.createDataFrame(rows, SCHEMA)


def test_token_ids_and_counts_match_the_library(docs):
    folder = os.environ["TOKENIZER_DIR"]
    word, byte = (Tokenizer.from_file(f"{folder}/{n}") for n in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    vocab, other = bpe.vocabulary_text("word_bpe_49k.json"), bpe.vocabulary_text("byte_bpe_50k.json")
    got = docs.withColumn("ids", bpe.token_ids(F.col("text"), vocab)).withColumn("n", token_counts.token_count(F.col("text"), other))
    for r in got.withColumn("back", bpe.decoded(F.col("ids"), vocab)).collect():
        ids = word.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == ids
        assert r["back"] == word.decode(ids, skip_special_tokens=False)
        assert r["n"] == len(byte.encode(r["text"] or "", add_special_tokens=False).ids)
    both = {(r["doc_id"], tuple(r["ids"]), r["decoded"]) for r in bpe.encode_and_decode(docs, vocab).collect()}
    assert both == {(r["doc_id"], tuple(r["ids"]), r["back"]) for r in got.withColumn("back", bpe.decoded(F.col("ids"), vocab)).collect()}


def test_word_splits_of_random_text_match_the_library():
    byte = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(5)
    texts = ["".join(rng.choice("'' \n\tstrvledm1é!x") for _ in range(rng.randrange(30))) for _ in range(3000)]
    counts = token_counts.counter(bpe.vocabulary_text("byte_bpe_50k.json")).count(texts)
    assert counts.tolist() == [len(byte.encode(t, add_special_tokens=False).ids) for t in texts]


def test_characters_are_split_as_by_the_library():
    word, byte = (bpe.vocabulary_text(n) for n in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    one, other = Tokenizer.from_str(word), Tokenizer.from_str(byte)
    # Those on which versions of Unicode differ, and some of all others.
    recent = set(bpe.recent_characters()[1])
    every = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000 and (c in recent or c % 59 == 0) and (c % 7 == 0 or c < 0x20000)]
    texts = ["".join(f"a{c}1 " for c in every[i : i + 2000]) for i in range(0, len(every), 2000)]
    counts = token_counts.counter(byte).count(texts)
    for text, ids, n in zip(texts, bpe.encoder(word).ids(texts), counts):
        assert np.frombuffer(ids, "<u4").tolist() == one.encode(text, add_special_tokens=False).ids
        assert n == len(other.encode(text, add_special_tokens=False).ids)


def test_long_words_match_the_library():
    word = bpe.vocabulary_text("word_bpe_49k.json")
    one, rng = Tokenizer.from_str(word), random.Random(3)
    texts = ["".join(rng.choices(letters, k=n)) for letters in ("a", "ab", "etaoinshrdlu", "éxyz") for n in (257, 1000, 30_000)]
    texts += ["".join(rng.choices("etaoinshrdlucmfwyp", k=400_000)), "a" * 400_000]
    for text, ids in zip(texts, bpe.encoder(word).ids(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == one.encode(text, add_special_tokens=False).ids


def test_packing_leaves_no_gaps_and_few_sequences(spark):
    rng = random.Random(1)
    lengths = [rng.choice([1, 7, 33, 34, 50, 66, 67, 99, 100, rng.randrange(1, 101)]) for _ in range(600)]
    items = spark.createDataFrame([(i // 2, n, "kept") for i, n in enumerate(lengths)], "id long, length long, offset_note string")
    placed = collections.defaultdict(list)
    rows = packing.pack(items, "length", ["id", "length"], 100).collect()
    assert sorted(r["length"] for r in rows) == sorted(lengths)
    for r in rows:
        placed[r["sequence_id"]].append((r["offset"], r["length"]))
    for held in placed.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 100
    assert len(placed) <= 1.05 * sum(lengths) / 100 + 1
    assert packing.pack(items.limit(0), "length", ["id"], 100).count() == 0


def test_fingerprint_groups_match_brute_force(docs):
    rows = simhash.group_near_duplicates(docs, shingle_words=3).collect()
    prints = {r["fingerprint"] for r in rows}
    group = {p: {p} for p in prints}
    for a in prints:
        for b in prints:
            if bin((a ^ b) & (2**64 - 1)).count("1") <= 3 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[b]:
                    group[p] = group[a]
    for r in rows:
        ids = [x["doc_id"] for x in rows if x["fingerprint"] in group[r["fingerprint"]] and x["doc_id"] is not None]
        assert r["component_id"] == min(ids, default=None)
    kept = simhash.keep_one_of_each_group(docs, shingle_words=3)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids)) and 20 not in ids and None in ids


def test_links_find_all_prints_within_three_bits(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(-(2**62), 2**62, 30)
    near = [int(b) ^ sum(1 << int(i) for i in rng.choice(62, 3, replace=False)) for b in base for _ in range(3)]
    prints = spark.createDataFrame([(int(x),) for x in {*map(int, base), *near}], "p long")
    found = {frozenset(r) for r in simhash.fingerprint_links(prints, "p", 3).collect()}
    assert all(frozenset((int(b), n)) in found for b, n in zip(np.repeat(base, 3), near))


def test_repeated_passage_stays_once(docs):
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    after = collections.defaultdict(list)
    for r in passages.remove_repeats(docs).collect():
        after[r["doc_id"]].append(r)
        text, at, kept = before[r["doc_id"]], 0, ""
        for gone in r["removed"]:
            kept, at = kept + text[at : gone["start"]], gone["end"]
        assert r["text"] == (None if text is None else kept + text[at:])
    assert after[0][0]["text"] == before[0] and after[23][0]["text"] == before[23]
    assert len(after[24][0]["text"].split()) <= 9 + 16 and len(after[20]) == 2
    assert 42 <= len(after[26][0]["text"].split()) <= 60  # a text that repeats itself keeps its first window


def test_repeated_lines_and_paragraphs_stay_once(spark):
    # Made-up texts: a line and a paragraph of short lines, among other text each time.
    line, verse = "Please  share this page with all your friends", "one grey stone\ntwo green\nthree blue lamps"
    rows = [
        (1, f"{prose(1, 12)}\n{line}\n{prose(2, 8)}\n\n{verse}\n\nshort line"),
        (2, f"{prose(3, 7)}\n{line.upper()}\r\n{prose(4, 9)}\nshort line"),
        (3, f"{verse}\n\n{prose(5, 6)} {line}\n{line}"),
    ]
    got = {r["doc_id"]: r["text"] for r in passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == rows[0][1]
    assert got[2] == f"{prose(3, 7)}\n{prose(4, 9)}\nshort line"
    assert got[3] == f"{prose(5, 6)} {line}\n"


def test_quality_counts(docs):
    for r in quality.score_quality(docs).collect():
        words = (r["text"] or "").split()
        grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = collections.Counter(grams)
        repeated = {i + k for i, g in enumerate(grams) if seen[g] > 1 for k in range(3)}
        q = r["quality"]
        assert (q["n_words"], q["n_repeat_words"]) == (len(words), len(repeated))
        assert q["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (q["kept"] and q["base_failed"])
    assert quality.passing_documents(docs).columns == docs.columns
    assert quality.passing_documents(docs.limit(0)).count() == 0


def test_url_rules_and_held_out_likeness(spark):
    # Made-up hosts: blocked ones share one habit of spelling, allowed ones another.
    url = lambda bad, i: f"https://{'zzq-win' if bad else 'garden'}{i % 17}.{'net' if bad else 'com'}/{'fr/' if bad else 'x/'}{i}"
    rows = [(i, url(i % 2, i)) for i in range(400)] + [(900 + i, f"http://{'zzq-win' if i % 2 else 'garden'}{i}.org/{i}") for i in range(40)]
    rows += [(2000, None), (2001, "no scheme"), (2002, "HTTP://WWW.Example.COM/en/a?x://y")]
    got = {r["page_id"]: r for r in url_filter.judge(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert got[1]["rule"] == "net/fr/" and got[0]["rule"] == "com/" and got[2002]["rule"] == "www.example.com/en/"
    assert (got[2000]["host"], got[2001]["path"], got[2000]["verdict"]) == ("", "", "allow")
    assert np.mean([(got[900 + i]["verdict"] == "block") == bool(i % 2) for i in range(40)]) > 0.9


def test_url_likeness_by_long_patterns_and_any_script(spark):
    # Made-up hosts. The Latin ones of both kinds have the same runs of three characters.
    names = {True: ("xaby11zabw11", "ставки"), False: ("xabw11zaby11", "погода")}
    url = lambda bad, i, end: f"https://{names[bad][i // 2 % 2]}.{end}/{i % 7}"
    rows = [(i, url(i % 2 == 1, i, "net/fr" if i % 2 else "com/fr")) for i in range(400)]
    rows += [(900 + i, url(i % 2 == 1, i, "org/fr")) for i in range(40)]
    got = {r["page_id"]: r for r in url_filter.judge(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert all(got[900 + i]["rule"] is None and got[900 + i]["verdict"] == ("block" if i % 2 else "allow") for i in range(40))


def test_threshold_below_zero_holds(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "calibrate", lambda *_: -50.0)
    rows = [(1, "http://a.com/x"), (2, "http://b.net/fr/y"), (3, "http://a.org/x"), (4, None), (5, "no scheme")]
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert got == {1: "allow", 2: "block", 3: "block", 4: "allow", 5: "allow"}


def test_chat_round_trip_with_parts(spark):
    # Made-up turns that hold the template's own control strings.
    texts = ["<|end|>\n&lt;| &amp; <|turn|>user\n", "", "a\nb"]
    part = lambda t, text=None, ref=None, units=None: (t, text, ref, units)
    rows = [(1, i, r, [part("text", t)]) for i, (r, t) in enumerate(zip(("user", "assistant", "assistant"), texts))]
    rows.append((2, 0, "user", [part("text", "see "), part("image", None, "s3://x", 3), part("text", None)]))
    out = chat.format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chat.PART}>"))
    digests = {r["conv_id"]: r for r in chat.conversation_digests(out).collect()}
    said = "".join(f"{r}\n{t}\n" for r, t in zip(("user", "assistant", "assistant"), texts))
    assert digests[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert digests[1]["loss_sha256"] == hashlib.sha256(b"a\nb").hexdigest()
    two = {r["conv_id"]: r for r in out.collect()}[2]
    assert "".join(s["text"] for s in two["segments"]) == "<|turn|>user\nsee <|image|><|end|>\n"
    assert [tuple(a) for a in two["attachments"]] == [("image", "s3://x", 768)]


def test_archives_give_back_payloads(spark, scratch_dir):
    rows = [(3, "http://a/", "é<p>"), (1, "http://b/", "é<p>"), (2, None, None), (4, "x\ny", ""), (5, "z", "\r\n\r\n")]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/warc")
    got = {r["page_id"]: r for r in warc.read_records(index, f"{scratch_dir}/warc").collect()}
    assert bytes(got[1]["payload"]).decode() == "é<p>" and bytes(got[5]["payload"]) == b"\r\n\r\n"
    assert (got[3]["record_type"], got[3]["refers_to"], got[3]["payload_bytes"]) == ("revisit", 1, 5)
    assert (got[4]["refers_to"], got[2]["record_type"]) == (2, "response")
    assert warc.read_records(index.where("url = 'z'"), f"{scratch_dir}/warc").count() == 1


@pytest.mark.parametrize("differs", [slice(0, 64), slice(0, 32), slice(9, 11)])
def test_vector_links_are_found_however_they_differ(spark, differs):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((3000, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    way = np.zeros_like(base)
    way[:, differs] = rng.standard_normal(way[:, differs].shape)
    way *= 0.19 / np.linalg.norm(way, axis=1, keepdims=True)
    x = np.concatenate([base, base + way]).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(9000, [1.0, 2.0], 1), (9001, [2.0, 4.0], 1), (9002, [1.0, 2.0, 0.0], 1)]
    got = {r["vec_id"]: r["n_links"] for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    y = x.astype(np.float64)
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    hit = y @ y.T >= 0.98
    np.fill_diagonal(hit, False)
    links = np.array([got[i] for i in range(len(x))])
    assert (links <= hit.sum(1)).all() and links.sum() >= 0.99 * hit.sum() > 0
    assert (got[9000], got[9001], got[9002]) == (1, 1, 0)


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((40, 16))
    close = np.concatenate([base[:10] + rng.standard_normal((10, 16)) * s for s in (0.05, 0.12, 0.2)])
    x = np.concatenate([base, close, base[:5]]).astype(np.float32)
    label = [1] * 40 + [1] * 30 + [1, 1, 1, 2, None]
    rows = [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(x, label))]
    rows += [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, [None] + [1.0] * 15, 1)]
    got = {r["vec_id"]: r for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), block=16).collect()}
    y = x.astype(np.float64)
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    hit = (y @ y.T >= 0.98) & np.array([[a == b and a is not None for b in label] for a in label])
    np.fill_diagonal(hit, False)
    assert hit.sum() > 20
    assert sum(r["n_links"] for r in got.values()) >= 0.97 * hit.sum()
    for i, row in enumerate(hit):
        assert got[i]["n_links"] <= row.sum() and got[i]["component_id"] <= i
    assert all((got[i]["n_links"], got[i]["component_id"]) == (0, i) for i in range(100, 104))
