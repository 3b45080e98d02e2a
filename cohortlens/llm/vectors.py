"""Near-duplicate embeddings by an inverted multi-index.

Unit vectors are cut in halves, and each half has its own codebook, trained on a sample of
at most ``sample`` vectors or sixteen per code, if that is more. The two codebooks span a grid
of cells, and every vector is filed in one. The codebooks grow with the square root of the
number of vectors, so that cells stay small. A query goes through the cells from the nearest
on: both halves' codes are sorted by how far the query would have to move to enter them, and
the two sequences followed together until the reach is used up. The reach is set so that
``recall`` of made neighbours at exactly the least similarity are found, whether they differ
in all dimensions, in one half or only in the two in which codes differ most. Of two cells the one with the lower number
visits the other. Every pair met is verified by cosine in double precision. Equal vectors of a
label are one row throughout and count as often as they occur.

Full cells are cut in blocks, and blocks are compared with blocks, so no task gets more
than two blocks. A comparison returns a count per vector and a spanning forest of the
links, never the pairs themselves. Vectors link only within their label. A NULL label, a
NULL or zero vector, and one with NULL or non-finite components link with nothing. Vectors of
different lengths never link.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.graph import checkpointed, link_components
from cohortlens.sources.tables import load


def _unit(rows) -> np.ndarray:
    x = np.stack(rows).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _squares(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances between vectors and codes."""
    return np.maximum((x * x).sum(1, keepdims=True) - 2 * x @ book.T + (book * book).sum(1), 0)


def made_neighbours(x: np.ndarray, least: float, spread: np.ndarray, rng) -> list[np.ndarray]:
    """For each unit vector neighbours at the cosine ``least`` that differ in all dimensions, in
    one half and in the two dimensions of the largest ``spread``."""
    near = []
    at = np.arange(x.shape[1])
    for differs in (at >= 0, at < len(at) // 2, np.isin(at, np.argsort(spread)[-2:])):
        way = np.where(differs, rng.standard_normal(x.shape), 0)
        way /= np.maximum(np.linalg.norm(way, axis=1, keepdims=True), 1e-12)
        # The step along the way that ends at this cosine solves a quadratic equation.
        along = (way * x).sum(1, keepdims=True)
        rest, lead = 1 - least * least, np.minimum(along * along - least * least, -1e-3)
        y = x + way * (-along * rest - np.sqrt((along * rest) ** 2 - lead * rest)) / lead
        near.append(y / np.linalg.norm(y, axis=1, keepdims=True))
    return near


class ProductGrid:
    """Two codebooks over the halves of unit vectors."""

    def __init__(self, sample: np.ndarray, least: float, recall: float, size: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.half = sample.shape[1] // 2
        self.books = [self._train(x, size, rng) for x in self._halves(sample)]
        some = sample[:4096]
        gaps = [g for g, _ in self.gaps(some)]
        spread = np.concatenate([b.std(axis=0) for b in self.books])
        needed = []
        for near in made_neighbours(some, least, spread, rng):
            entered = [own for _, own in self.gaps(near)]
            needed.append(sum(g[np.arange(len(some)), own] for g, own in zip(gaps, entered)))
        self.reach = max(float(np.quantile(n, recall)) for n in needed) + 1e-9

    def _halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[:, : self.half], x[:, self.half :]

    @staticmethod
    def _train(x: np.ndarray, size: int, rng) -> np.ndarray:
        book = x[rng.choice(len(x), min(size, len(x)), replace=False)]
        for _ in range(15):
            near = _squares(x, book).argmin(1)
            book = np.stack([x[near == k].mean(0) if (near == k).any() else book[k] for k in range(len(book))])
        return book

    def gaps(self, x: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each half: the squared distance from each vector to the border of each code's
        region, 0 for its own, and the number of its own code."""
        found = []
        for book, y in zip(self.books, self._halves(x)):
            d = _squares(y, book)
            own = d.argmin(1)
            apart = np.sqrt(_squares(book, book))[own]
            gap = np.where(apart > 1e-6, (d - d.min(1, keepdims=True)) / np.maximum(2 * apart, 1e-12), 0.0)
            gap[np.arange(len(x)), own] = 0
            found.append((gap**2, own))
        return found

    def visited(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's own cell, and (vector, cell) of all cells within reach."""
        (one, a), (two, b) = self.gaps(x)
        width = len(self.books[1])
        first, second = one.argsort(axis=1), two.argsort(axis=1)
        at, cells = [], []
        for i in range(len(x)):
            # The farther the first sequence is followed, the less is left for the second.
            upto = np.searchsorted(two[i, second[i]], self.reach - one[i, first[i]], side="right")
            steps = np.arange(upto.sum()) - np.repeat(np.cumsum(upto) - upto, upto)
            cells.append(np.repeat(first[i], upto) * width + second[i, steps])
            at.append(np.full(len(steps), i))
        return a * width + b, np.concatenate(at), np.concatenate(cells)


def _forest(hit: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that join what the pairs in ``hit`` join, at most one per row and column."""
    label = np.arange(len(columns))
    far = len(columns)
    while True:
        of_row = np.where(hit, label[None], far).min(1)
        new = np.minimum(label, np.where(hit, of_row[:, None], far).min(0))
        new = new[new]
        if (new == label).all():
            break
        label = new
    a = np.r_[rows[of_row < far], columns[label != np.arange(len(columns))]]
    b = np.r_[columns[of_row[of_row < far]], columns[label[label != np.arange(len(columns))]]]
    return a, b


def link_vectors(
    vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label",
    least: float = 0.98, recall: float = 0.999, sample: int = 4096, block: int = 1024,
) -> DataFrame:
    """``(id, n_links, component_id)`` per row: how many other vectors it links with directly,
    and the smallest id that links reach, its own included."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0) & F.col(label).isNotNull(), F.lit(False))
    rows = vectors.select(F.col(id).alias("id"), F.col(label).alias("label"), F.when(usable, F.col(vector)).alias("v"))
    rows = checkpointed(rows.withColumn("key", F.when(F.col("v").isNotNull(), F.sha2(F.concat_ws(" ", F.col("label").cast("string"), F.col("v").cast("string")), 256))))
    kinds = rows.where("key is not null").groupBy("key").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"), F.first("v").alias("v"), F.first("label").alias("label"))
    kinds = checkpointed(kinds.withColumn("node", F.xxhash64("key")))
    found, longest = kinds.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    if not found:
        return rows.select(F.col("id").alias(id), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    # Zeros at the end change no cosine; the length is part of the label from here on.
    zeros = F.array_repeat(F.lit(0).cast(vectors.schema[vector].dataType.elementType), F.lit(longest) - F.size("v"))
    padded = kinds.select("node", "n", F.concat("v", zeros).alias("v"), F.concat_ws(" ", F.size("v").cast("string"), F.col("label").cast("string")).alias("label"))
    codes = 2 ** max(2, math.ceil(math.log2(found / 256) / 2)) if found > 256 else 4
    drawn = padded.orderBy("node").limit(max(sample, 16 * codes)).select("v").collect()
    grid = ProductGrid(_unit([r["v"] for r in drawn]), least, recall, codes)

    def visit(batches):
        for batch in batches:
            own, at, cell = grid.visited(_unit(batch["v"]))
            later = cell >= own[at]
            at, cell = at[later], cell[later]
            raw = [np.asarray(v, np.float32).tobytes() for v in batch["v"]]
            for query, i, c in ((False, np.arange(len(own)), own), (True, at, cell)):
                yield pd.DataFrame({
                    "label": batch["label"].to_numpy()[i], "cell": c, "query": query, "node": batch["node"].to_numpy()[i],
                    "n": batch["n"].to_numpy()[i], "own": own[i], "raw": [raw[k] for k in i],
                })

    filed = padded.mapInPandas(visit, "label string, cell int, query boolean, node long, n long, own int, raw binary")
    filed = checkpointed(filed)
    sizes = filed.groupBy("label", "cell").agg(
        F.ceil(F.sum((~F.col("query")).cast("int")) / block).cast("int").alias("bases"), F.ceil(F.sum(F.col("query").cast("int")) / block).cast("int").alias("queries")
    )
    sized = filed.join(checkpointed(sizes.where("bases > 0 and queries > 0")), ["label", "cell"])
    own = F.pmod(F.col("node"), F.when(F.col("query"), F.col("queries")).otherwise(F.col("bases"))).cast("int")
    others = F.sequence(F.lit(0), F.when(F.col("query"), F.col("bases")).otherwise(F.col("queries")) - 1)
    dealt = sized.select("label", "cell", "query", "node", "n", "own", "raw", own.alias("own_block"), F.explode(others).alias("other"))
    dealt = dealt.withColumn("base_block", F.when(F.col("query"), F.col("other")).otherwise(F.col("own_block"))).withColumn("query_block", F.when(F.col("query"), F.col("own_block")).otherwise(F.col("other")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        q, b = group[group["query"]], group[~group["query"]]
        if not len(q) or not len(b):
            return pd.DataFrame({"a": [], "b": [], "links": []}).astype("int64")
        x, y = (np.frombuffer(b"".join(g["raw"]), np.float32).reshape(len(g), -1).astype(np.float64) for g in (q, b))
        cosine = (x @ y.T) / (np.linalg.norm(x, axis=1)[:, None] * np.linalg.norm(y, axis=1))
        qn, bn = q["node"].to_numpy(), b["node"].to_numpy()
        # Within a cell a pair is met from both sides and counts once.
        hit = (cosine >= least) & ((q["own"].to_numpy() != q["cell"].to_numpy())[:, None] | (qn[:, None] > bn))
        left, right = _forest(hit, qn, bn)
        totals = np.r_[hit @ b["n"].to_numpy(), q["n"].to_numpy() @ hit]
        nodes = np.r_[qn, bn]
        some = totals > 0
        return pd.DataFrame({"a": np.r_[left, nodes[some]], "b": np.r_[right, nodes[some]], "links": np.r_[np.zeros(len(left), np.int64), totals[some]]}).astype("int64")

    found = dealt.select("label", "cell", "base_block", "query_block", "query", "node", "n", "own", "raw")
    found = checkpointed(found.groupBy("label", "cell", "base_block", "query_block").applyInPandas(compare, "a long, b long, links long"))
    counts = found.where("links > 0").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = checkpointed(link_components(found.where("links = 0"), "a", "b"))
    named = kinds.select("node", "key", "id", "n").join(counts, "node", "left").join(groups, "node", "left")
    named = checkpointed(named.select("key", "id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")))
    least_id = checkpointed(named.groupBy("component").agg(F.min("id").alias("component_id")))
    named = checkpointed(named.join(least_id, "component").select("key", "n_links", "component_id"))
    return rows.join(named, "key", "left").select(
        F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of a label whose cosine is 0.98 or more, grouped; the smallest id is kept."""
    linked = link_vectors(load(spark, tables_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
