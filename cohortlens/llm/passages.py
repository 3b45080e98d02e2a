"""Removing passages that repeat, within and across documents, wherever they begin.

Repeated passages often begin in the middle of lines, and short lines often repeat among
other text each time. So three kinds of units are compared: windows of words, whole lines,
and whole paragraphs (lines up to an empty one). Lines and paragraphs count from
``min_line_words`` words on, as shorter ones are mostly headings, list items and brackets
that belong to their text. Words are normalised (A-Z in lower case, split at ASCII white
space), and of every ``slack`` neighbouring windows of
``min_words - slack + 1`` words the one with the smallest digest is chosen. The choice
depends on the words alone, so a passage of ``min_words`` words or more shares chosen
windows with each of its copies. Of the occurrences of a digest, the one ranked first by
(document id, position) stays and the others are removed. At either end of a removed passage
that does not fill its lines fewer than ``slack`` words can stay.

A task first compares the units that it made itself, up to ``held_units`` at a time. All but
the first of a digest are removed whatever other tasks hold, so only the first ones are
grouped globally, and a line that stands in every document is no large group.

NULL and empty texts lose nothing. Rows repeated with the
same id and text count as one occurrence and are treated alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators.graph import checkpointed
from cohortlens.sources.tables import load

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _window_digests(values: np.ndarray, width: int) -> np.ndarray:
    """Polynomial digests of ``width`` neighbouring values, by doubling the span summed."""
    digest, base, covered, step = np.zeros(len(values) - width + 1, np.uint64), np.uint64(0x9E3779B97F4A7C15), 0, 1
    with np.errstate(over="ignore"):
        while step <= width:
            if width & step:
                digest = digest * base + values[covered : covered + len(digest)]
                covered += step
            values = values[:-step] * base + values[step:]
            base = base * base
            step *= 2
    return digest


def _chosen_windows(values: np.ndarray, min_words: int, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, digests) of the windows chosen among the words with these values."""
    width = min_words - slack + 1
    if len(values) < width:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    digest = _window_digests(values, width)
    span = min(slack, len(digest))
    picked = np.lib.stride_tricks.sliding_window_view(digest, span).argmin(axis=1) + np.arange(len(digest) - span + 1)
    at = np.unique(picked)
    return at, digest[at]


def _lines_and_paragraphs(sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(begins, ends), by word, of the lines with ``sizes`` words and of the paragraphs of
    several lines, where they have ``least`` words or more."""
    ends = np.cumsum(sizes)
    edges = np.diff(np.r_[False, sizes > 0, False].astype(np.int8))
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
    first, last = first[last > first], last[last > first]
    begins, ends = np.r_[ends - sizes, (ends - sizes)[first]], np.r_[ends, ends[last]]
    long = ends - begins >= least
    return begins[long], ends[long]


def text_units(text: str | None, min_words: int, slack: int, min_line_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(spans, digests) of the units of a text. A span has the position of the first word in
    its upper 32 bits and the number of words in the lower ones."""
    lines = [line.split() for line in (text or "").encode("utf-8", "replace").lower().split(b"\n")]
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    values = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(lines)), np.uint64, sizes.sum())
    at, windows = _chosen_windows(values, min_words, slack)
    begins, ends = _lines_and_paragraphs(sizes, min_line_words)
    whole = np.fromiter((xxhash.xxh3_64_intdigest(values[a:b].tobytes()) for a, b in zip(begins, ends)), np.uint64, len(begins))
    spans = np.r_[at << 32 | (min_words - slack + 1), begins << 32 | (ends - begins)]
    return spans, np.r_[windows, whole].view(np.int64)


def _row_key(id: str, text: str) -> Column:
    return F.xxhash64(F.col(id), F.col(text))


def _first_of_each(docs: list[pa.RecordBatch], found: list[tuple[np.ndarray, np.ndarray]]) -> list[pa.RecordBatch]:
    """What ``found``, the units of the rows of ``docs`` (_doc, _key), tells by itself: the first
    unit of each digest, and with ``_late`` the words that the others lose, filed under their
    own document instead of the digest."""
    rows = pa.Table.from_batches(docs).combine_chunks()
    keys = rows["_key"].to_numpy()
    order = pc.sort_indices(rows, [("_doc", "ascending"), ("_key", "ascending")], null_placement="at_start").to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    row = np.repeat(np.arange(len(keys)), [len(spans) for spans, _ in found])
    spans, digests = (np.concatenate([f[i] for f in found]) for i in (0, 1))
    order = np.lexsort((spans, rank[row], digests))
    row, spans, digests = row[order], spans[order], digests[order]
    lead = np.r_[True, digests[1:] != digests[:-1]]
    first = np.flatnonzero(lead)[np.cumsum(lead) - 1]
    begin, end = spans >> 32, (spans >> 32) + (spans & 0xFFFFFFFF)
    here = ~lead & (keys[row] == keys[row[first]])
    begin = np.where(here, np.maximum(begin, end[first]), begin)
    used = np.flatnonzero(lead | ((begin < end) & ~(here & (spans == spans[first]))))
    used = used[np.argsort(row[used], kind="stable")]  # rows of one document together compress well
    row, late = row[used], ~lead[used]
    of = rows.take(pa.array(row))
    columns = [late, np.where(late, keys[row], digests[used]), of["_doc"], of["_key"], begin[used].astype(np.int32), end[used].astype(np.int32)]
    return pa.table(columns, names=["_late", "_digest", "_doc", "_key", "_from", "_to"]).to_batches()


def repeated_spans(
    docs: DataFrame, id: str, text: str, min_words: int = 50, slack: int = 9, min_line_words: int = 5, held_units: int = 1_000_000
) -> DataFrame:
    """``(_key, _from, _to)``: the words to remove from each document, as half-open spans."""

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, found, held = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows.append(part.select(["_doc", "_key"]))
                found += [text_units(t.as_py(), min_words, slack, min_line_words) for t in part.column("_text")]
                held += sum(len(spans) for spans, _ in found[-part.num_rows :])
                if held >= held_units:
                    yield from _first_of_each(rows, found)
                    rows, found, held = [], [], 0
        if held:
            yield from _first_of_each(rows, found)

    named = docs.where(F.length(text) >= 2 * min(min_line_words, min_words - slack + 1) - 1).select(F.col(id).alias("_doc"), _row_key(id, text).alias("_key"), F.col(text).alias("_text"))
    kind = docs.schema[id].dataType.simpleString()
    every = named.mapInArrow(units, f"_late boolean, _digest long, _doc {kind}, _key long, _from int, _to int")
    same = Window.partitionBy("_late", "_digest").orderBy("_doc", "_key", "_from")
    marked = every.withColumn("_first", F.first(F.struct("_key", "_from", "_to")).over(same))
    here = ~F.col("_late") & (F.col("_first._key") == F.col("_key"))
    # Where a text repeats itself with overlap, its first window stays whole.
    begin = F.when(here, F.greatest("_from", "_first._to")).otherwise(F.col("_from"))
    lost = F.col("_late") | ~(here & (F.col("_from") == F.col("_first._from")))
    return marked.where(lost).select("_key", begin.alias("_from"), "_to").where("_from < _to")


def remove_repeats(
    docs: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = 50, slack: int = 9, min_line_words: int = 5
) -> DataFrame:
    """``docs`` with ``text`` cut and ``removed``: the spans taken out as (start, end) code
    points of the original text. A column already named ``removed`` is replaced."""
    spans = repeated_spans(docs, id, text, min_words, slack, min_line_words)
    spans = checkpointed(spans.groupBy("_key").agg(F.collect_set(F.struct("_from", "_to")).alias("_spans")))

    @F.pandas_udf("text string, removed array<struct<start:int,end:int>>")
    def cut(texts: pd.Series, words: pd.Series) -> pd.DataFrame:
        rows = [(t, []) if w is None else _cut(t, w) for t, w in zip(texts, words)]
        return pd.DataFrame({"text": [r[0] for r in rows], "removed": [r[1] for r in rows]})

    keyed = docs.withColumn("_key", _row_key(id, text)).join(spans, "_key", "left")
    out = keyed.withColumn("_cut", cut(F.col(text), F.col("_spans")))
    columns = [F.col("_cut.text").alias(c) if c == text else F.col(c) for c in docs.columns if c != "removed"]
    return out.select(*columns, F.col("_cut.removed").alias("removed"))


def _cut(text: str, spans) -> tuple[str, list[dict[str, int]]]:
    """The text without the given words and the white space after them, and what went."""
    raw = text.encode("utf-8", "replace")
    starts = [m.start() for m in _WORD.finditer(raw)] + [len(raw)]
    merged: list[list[int]] = []
    for a, b in sorted((s["_from"], s["_to"]) for s in spans):
        if merged and a <= merged[-1][1]:
            merged[-1][1] = max(b, merged[-1][1])
        else:
            merged.append([a, b])
    kept, removed, at, chars = [], [], 0, 0
    for a, b in merged:
        before, gone = raw[at : starts[a]].decode(), raw[starts[a] : starts[b]].decode()
        kept.append(before)
        removed.append({"start": chars + len(before), "end": chars + len(before) + len(gone)})
        chars, at = removed[-1]["end"], starts[b]
    return "".join(kept) + raw[at:].decode(), removed


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more, and the whole lines and
    paragraphs of 5 or more, that an earlier text has."""
    return remove_repeats(load(spark, tables_dir, "documents"))
