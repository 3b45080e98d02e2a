"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

A fingerprint has 64 bits, each set when it is set in more than half of the XXH64 hashes
(seed 42) of the text's word shingles. Words are split at ASCII white space after
lower-casing A-Z; a text of fewer words than a shingle is one shingle; a text without
words (NULL and empty ones too) has fingerprint 0 and links like any other.

Finding pairs meets in the middle: two fingerprints at most ``d`` bits apart share a
variant within ``d // 2`` bits of both. For odd ``d`` the bit left over lies in one of
four 16-bit blocks, so the variants are made with each block blanked in turn. For three
bits this is 196 variants a fingerprint, where the full ball would have 2,081, and the
remaining 48 bits keep chance collisions rare. Equal fingerprints are one row before
that, and a bucket holds at most the fingerprints of a small ball, whatever the number of
documents, so no bucket grows with the data. Within a bucket every pair is verified, but
a bucket emits a spanning forest of its links, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.graph import checkpointed, link_components
from cohortlens.sources.tables import load

_ALL = (1 << 64) - 1


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash fingerprint of one text as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
        shingle_words = 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 5, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the column ``name`` holding the fingerprint of ``text`` as a long."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        # One text at a time becomes a Python string, never a whole batch.
        return pa.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return docs.withColumn(name, fingerprint(F.col(text)))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _balls(max_bits: int) -> list[tuple[int, list[int]]]:
    """(bits kept, flips) per ball: the flips within half the distance, and in the bits of a
    blanked block its number, so that buckets of different blocks never meet."""
    blocks = [0xFFFF << at for at in range(0, 64, 16)] if max_bits % 2 else [0]
    balls = []
    for number, blank in enumerate(blocks):
        bits = [1 << i for i in range(64) if not blank >> i & 1]
        tag = number << (16 * number) if blank else 0
        flips = [tag ^ sum(c) for r in range(max_bits // 2 + 1) for c in combinations(bits, r)]
        balls.append((_signed(_ALL ^ blank), [_signed(x) for x in flips]))
    return balls


def _near(x, y, max_bits: int):
    return np.bitwise_count(np.bitwise_xor(x, y).view(np.uint64)) <= max_bits


def _bucket_links(keys: np.ndarray, prints: np.ndarray, max_bits: int, small: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Links within the buckets of rows sorted by key."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    left, right = [], []
    for size in range(2, small + 1):
        at = starts[sizes == size]
        for i, j in combinations(range(size), 2) if len(at) else ():
            x, y = prints[at + i], prints[at + j]
            ok = _near(x, y, max_bits)
            left.append(x[ok])
            right.append(y[ok])
    for at, size in zip(starts[sizes > small], sizes[sizes > small]):
        rest = prints[at : at + size]
        while len(rest):
            found, rest = [rest[0]], rest[1:]
            while found and len(rest):
                x = found.pop()
                ok = _near(rest, x, max_bits)
                left.append(np.full(ok.sum(), x))
                right.append(rest[ok])
                found.extend(rest[ok])
                rest = rest[~ok]
    none = np.empty(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def fingerprint_links(prints: DataFrame, column: str, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` that join any two of the distinct fingerprints in ``prints`` at most
    ``max_bits`` apart, directly or through others that are."""
    def ball(keep: int, flips: list[int]) -> Column:
        base = F.col(column).bitwiseAND(F.lit(keep))
        return F.transform(F.array(*map(F.lit, flips)), lambda x: base.bitwiseXOR(x))

    variants = F.concat(*[ball(*b) for b in _balls(max_bits)])
    # A few merged partitions of fingerprints would become very large ones of variants.
    prints = prints.repartition(-(-prints.count() // 10_000) or 1, column)
    buckets = prints.select(F.explode(variants).alias("key"), F.col(column).alias("print"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held_keys, held = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            keys = np.r_[held_keys, batch["key"].to_numpy()]
            values = np.r_[held, batch["print"].to_numpy()]
            if not len(keys):
                continue
            whole = np.searchsorted(keys, keys[-1])  # the last bucket may go on in the next batch
            a, b = _bucket_links(keys[:whole], values[:whole], max_bits) if whole else (held[:0], held[:0])
            held_keys, held = keys[whole:], values[whole:]
            yield pd.DataFrame({"a": a, "b": b}).drop_duplicates()
        if len(held_keys):
            a, b = _bucket_links(held_keys, held, max_bits)
            yield pd.DataFrame({"a": a, "b": b})

    return buckets.repartition("key").sortWithinPartitions("key").mapInPandas(link, "a long, b long")


def group_near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 5, max_bits: int = 3
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``: ``component_id`` is the
    smallest id that links reach, the row's own included.

    Rows repeated in ``docs`` are repeated in the result. A NULL id is never the smallest
    unless the group has no other."""
    marked = checkpointed(with_fingerprint(docs.select(id, text), text, shingle_words, "fingerprint").select(id, "fingerprint"))
    first = checkpointed(marked.groupBy("fingerprint").agg(F.min(id).alias("_first")))
    tied = checkpointed(link_components(fingerprint_links(first, "fingerprint", max_bits), "a", "b"))
    with_first = tied.join(first, tied.node == first.fingerprint)
    smallest = checkpointed(with_first.groupBy("component").agg(F.min("_first").alias("_smallest")))
    named = tied.join(smallest, "component").select(F.col("node").alias("fingerprint"), "_smallest")
    labels = first.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("_smallest", "_first").alias("component_id"))
    return marked.join(checkpointed(labels), "fingerprint").select(id, "fingerprint", "component_id")


def keep_one_of_each_group(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 5, max_bits: int = 3
) -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the smallest id stays,
    once if it is repeated. Rows with a NULL id cannot be named as a duplicate and stay."""
    groups = group_near_duplicates(docs.where(F.col(id).isNotNull()), id, text, shingle_words, max_bits)
    kept = groups.where(F.col(id) == F.col("component_id")).groupBy(F.col(id).alias("_id")).agg(F.count(F.lit(1)).alias("_rows"))
    kept = checkpointed(kept)
    once, repeated = kept.where("_rows = 1"), kept.where("_rows > 1")
    return (
        docs.join(once, docs[id] == once["_id"], "left_semi")
        .unionByName(docs.join(repeated, docs[id] == repeated["_id"], "left_semi").dropDuplicates([id]))
        .unionByName(docs.where(F.col(id).isNull()))
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word SimHash fingerprints lie within three bits."""
    groups = group_near_duplicates(load(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")
