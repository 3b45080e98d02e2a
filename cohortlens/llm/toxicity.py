"""A toxicity score for every text, learned from labelled ones.

A text is the bag of its words' runs of ``NGRAMS`` characters, word ends included, so that a
word never seen before shares most of its runs, and with them their meaning, with the word
that it misspells. Every run has a small vector; the mean of a text's vectors goes into a
linear softmax over the two labels. Vectors and softmax are trained together, in numpy, by
mini-batches. Runs that are as frequent in toxic texts as in others, within chance, have no
vector: they would only help to remember single texts. ``PADDING`` empty runs are added to
every bag, so that a text of few words isn't judged by one run.

Training takes a bounded sample of the labelled texts, chosen by the digest of their ids: at
most ``max_documents`` and, of these, at most ``max_chars`` characters in all. All texts are
scored where they are read, whole. As only the mean counts, each run's vector is reduced to
the one number that it adds to the score, and tasks get those.

NULL and empty texts, and texts without a letter or digit, have the score of an empty bag.
Rows repeated with the same text get the same score. Without examples of both labels every
text has the same score: 1 if all are toxic, else 0.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.sources.tables import load

NGRAMS = (3, 4, 5, 6)
BITS = 20
PADDING = 100
_GAPS = re.compile(r"[\W_]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def ngram_numbers(text: str | None) -> np.ndarray:
    """A number below 2 ** ``BITS`` for each character run within the words of a text."""
    chars = np.frombuffer(f" {_GAPS.sub(' ', (text or '').lower()).strip()} ".encode("utf-32-le", "replace"), np.uint32)
    gaps = np.cumsum(chars == 32)
    digest, found = chars.astype(np.uint64), []
    for n in range(2, max(NGRAMS) + 1):
        if n > len(chars):
            break
        digest = digest[:-1] * _BASE + chars[n - 1 :]
        if n in NGRAMS:
            # Only the first and the last character of a run may be a gap.
            inside = gaps[n - 2 : len(gaps) - 1] == gaps[: len(gaps) - n + 1]
            found.append((digest[inside] * _BASE >> np.uint64(64 - BITS)).astype(np.int32))
    return np.concatenate(found) if found else np.empty(0, np.int32)


@dataclass
class Model:
    """What each character run adds to the log-odds of a text, and what every text starts from."""

    runs: np.ndarray
    weights: np.ndarray
    start: float

    def table(self) -> np.ndarray:
        weights = np.zeros(1 << BITS)
        weights[self.runs] = self.weights
        return weights

    def score(self, text: str | None, table: np.ndarray) -> float:
        found = table[ngram_numbers(text)]
        odds = self.start + found.sum() / (len(found) + PADDING)
        return 1 / (1 + math.exp(-min(max(odds, -500), 500)))


def telling_runs(bags: Sequence[np.ndarray], toxic: np.ndarray, least_texts: int, least_deviation: float) -> np.ndarray:
    """The runs in ``least_texts`` or more whose number of toxic texts deviates from its
    expectation by ``least_deviation`` standard deviations or more."""
    count = lambda some: np.bincount(np.concatenate(some), minlength=1 << BITS)
    texts, share = count(bags), toxic.mean()
    expected = texts * share
    spread = np.sqrt(np.maximum(expected * (1 - share) * (1 - (texts - 1) / len(bags)), 1e-12))
    deviation = np.abs(count([b for b, t in zip(bags, toxic) if t]) - expected) / spread
    return np.flatnonzero((texts >= least_texts) & (deviation >= least_deviation))


def train(
    examples: Sequence[tuple[str | None, int]],
    size: int = 8,
    epochs: int = 60,
    batch: int = 64,
    rate: float = 0.1,
    scale: float = 300.0,
    least_texts: int = 3,
    least_deviation: float = 4.0,
    seed: int = 0,
) -> Model:
    """Fit run vectors of ``size`` numbers and a softmax to ``(text, label)`` examples."""
    toxic = np.array([label for _, label in examples], np.int64)
    nothing = np.empty(0, np.int64)
    if len(toxic) == 0 or toxic.min() == toxic.max():
        return Model(nothing, nothing, 500.0 if toxic.any() else -500.0)
    counted = [np.unique(ngram_numbers(t), return_counts=True) for t, _ in examples]
    runs = telling_runs([b for b, _ in counted], toxic, least_texts, least_deviation)
    shares = []
    for bag, n in counted:
        at = np.minimum(np.searchsorted(runs, bag), max(len(runs) - 1, 0))
        known = runs[at] == bag if len(runs) else np.zeros(len(bag), bool)
        shares.append((at[known], n[known] * (scale / (n.sum() + PADDING))))
    rng = np.random.default_rng(seed)
    vectors, softmax, bias = rng.standard_normal((len(runs), size)) * 0.01, rng.standard_normal((size, 2)), np.log([1 - toxic.mean(), toxic.mean()])
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for part in np.array_split(rng.permutation(len(toxic)), -(-len(toxic) // batch)):
            bags = np.zeros((len(part), len(runs)))
            for row, i in enumerate(part):
                bags[row, shares[i][0]] = shares[i][1]
            means = bags @ vectors
            odds = means @ softmax + bias
            chance = np.exp(odds - odds.max(axis=1, keepdims=True))
            error = chance / chance.sum(axis=1, keepdims=True) - np.eye(2)[toxic[part]]
            vectors -= step * bags.T @ (error @ softmax.T)
            softmax -= step * 0.01 * means.T @ error
            bias -= step * 0.01 * error.sum(axis=0)
    return Model(runs, vectors @ (softmax[:, 1] - softmax[:, 0]) * scale, float(bias[1] - bias[0]))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id: str, text: str, label: str, max_documents: int = 5000, max_chars: int = 12_000_000
) -> list:
    """``(text, label)`` of a bounded sample of the labelled documents; an id counts once."""
    place = F.xxhash64(id)
    chosen = labels.where(F.col(label).isNotNull() & F.col(id).isNotNull()).groupBy(id).agg(F.max(label).alias("_label"))
    chosen = chosen.orderBy(place, id).limit(max_documents)
    # No more rows than the sample has are broadcast.
    found = docs.select(id, F.coalesce(text, F.lit("")).alias("_text")).join(F.broadcast(chosen), id)
    found = found.groupBy(id).agg(F.max("_text").alias("_text"), F.max("_label").alias("_label"))
    so_far = F.sum(F.length("_text")).over(Window.orderBy(place, id))
    return found.withColumn("_chars", so_far).where(F.col("_chars") <= max_chars).orderBy("_chars", id).select("_text", "_label").collect()


def toxicity(text: Column, model: Model) -> Column:
    """The chance that a text is toxic, 0 to 1."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = model.table()
        for texts in batches:
            yield pd.Series([model.score(t, table) for t in texts], dtype=float)

    return score(text)


def scored_documents(spark: SparkSession, tables_dir: str, least_score: float = 0.7) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones; the others
    are ``held_out`` to measure how well it does."""
    held_out = lambda id: F.crc32(F.col(id).cast("string")) % 3 == 1
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    labels = load(spark, tables_dir, "labels").where(~held_out("doc_id"))
    model = train(labelled_sample(docs, labels, "doc_id", "text", "toxic"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least_score).cast("int"))
