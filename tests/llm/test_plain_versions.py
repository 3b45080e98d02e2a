"""Corpus jobs over whole tables with nulls and repeated rows, against plain versions of them."""

import base64
import collections
import hashlib
import os
import re
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm import packing, passages, url_filter, warc
from cohortlens.sources.tables import load


def test_removed_words_are_those_of_later_occurrences(spark, odd):
    docs = load(spark, odd, "documents").select("doc_id", "text").where("doc_id % 4 = 0 or text is null")
    docs = docs.unionByName(docs.limit(5)).unionByName(docs.limit(5).withColumn("text", F.concat("text", F.lit(" more"))))
    keyed = docs.select("doc_id", passages._row_key("doc_id", "text").alias("key"), "text").distinct().collect()
    first, units = {}, []
    for doc, key, text in sorted(keyed, key=lambda r: (r[0], r[1])):
        for span, digest in sorted(zip(*map(np.ndarray.tolist, passages.text_units(text, 50, 9, 5)))):
            here = (key, span >> 32, (span >> 32) + (span & 0xFFFFFFFF))
            units.append((first.setdefault(digest, here), here))
    want = collections.defaultdict(set)
    for (key, begin, end), (own, start, stop) in units:
        if key != own:
            want[own].update(range(start, stop))
        elif start != begin:
            want[own].update(range(max(start, end), stop))
    for held in (40, 1_000_000):
        got = collections.defaultdict(set)
        for key, start, stop in passages.repeated_spans(docs, "doc_id", "text", held_units=held).collect():
            got[key].update(range(start, stop))
        assert got == {k: v for k, v in want.items() if v}


def test_pieces_hold_the_library_ids(spark, odd):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = collections.Counter()
    for doc, text in load(spark, odd, "documents").select("doc_id", "text").collect():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, at in enumerate(range(0, len(ids), 4096)):
            part = ids[at : at + 4096]
            want[doc, piece, at, len(part), zlib.crc32(part.tobytes())] += 1
    placed = packing.packed_documents(spark, odd).collect()
    assert collections.Counter(tuple(r)[:5] for r in placed) == want
    ends = collections.defaultdict(int)
    for r in sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 4096


def test_hosts_paths_and_rules(spark, odd):
    pages = load(spark, odd, "pages")
    got = pages.select("url", *url_filter.host_and_path(F.col("url")))
    got = got.toDF("url", "host", "path").select("*", url_filter.fitting_rule(F.col("host"), F.col("path"), url_filter.RULES)["rule"])
    for url, host, path, rule in got.collect():
        rest = (url or "").partition("://")[2]
        name = re.split("[/?#]", rest)[0]
        assert host == "".join(c.lower() if c.isascii() else c for c in name)
        assert path == re.split("[?#]", rest[len(name) :])[0]
        fits = [h + p for h, p, _ in url_filter.RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert rule == max(fits, key=len, default=None)


def test_archived_pages(spark, odd):
    pages = [(r[0], (r[1] or "").encode()) for r in load(spark, odd, "pages").select("page_id", "html").collect()]
    first = {}
    for page, body in sorted(pages):
        first.setdefault(body, page)
    want = collections.Counter()
    for page, body in pages:
        own = first[body] == page
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        want[page, len(body), digest, "response" if own else "revisit", None if own else first[body]] += 1
    assert collections.Counter(map(tuple, warc.archived_pages(spark, odd).collect())) == want
