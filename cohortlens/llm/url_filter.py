"""Judging URLs by rules, and those no rule covers by a character language model.

A rule names a host and a path; it fits the host and its subdomains where the URL's path
starts with the rule's, and the longest fitting rule decides. URLs that rules decide are
the examples: two variable-order Markov models, one of allowed and one of blocked URLs,
count every character after up to ``order`` characters before it. Each order is smoothed
with the one below it, in proportion to how often its context was seen. A URL's score is
the mean log likelihood ratio per character; the threshold is the one that best separates
the examples, weighing both classes alike. The counts are a table with a row for every
sequence of characters that occurs, so the model grows with the URLs and knows any script.

A NULL URL, or one without ``://``, has an empty host and path and scores 0. Without
examples of both classes every score is 0. An empty host, or a score of at most the
threshold, allows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators.graph import checkpointed
from cohortlens.sources.tables import load

#: (host, path, verdict)
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A-Z in lower case, and the path up to ``?``, ``#`` or the end."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, NULL where none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def character_grams(urls: DataFrame, order: int) -> DataFrame:
    """``(_url, gram, bad, good)`` for every character of ``urls``: ``gram`` ends in it and
    begins ``order`` characters before, with NUL for those before the start."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                padded = ["\0" * order + u.lower() for u in part.column("url").to_pylist()]
                rows = pa.array(np.repeat(np.arange(len(padded)), [len(p) - order for p in padded]))
                found = pa.array([p[i : i + order + 1] for p in padded for i in range(len(p) - order)], pa.string())
                rest = [part.column(c).take(rows) for c in ("_url", "bad", "good")]
                yield pa.RecordBatch.from_arrays([rest[0], found, *rest[1:]], names=["_url", "gram", "bad", "good"])

    return urls.select("_url", "url", "bad", "good").mapInArrow(grams, "_url long, gram string, bad long, good long")


def likelihood_ratios(grams: DataFrame, order: int) -> DataFrame:
    """``(gram, ratio)``: the log likelihood ratio, blocked to allowed, of the last character
    of each gram after the others. Empty without examples of both classes."""
    sums = [F.sum(c).alias(c) for c in ("bad", "good")]
    whole = checkpointed(grams.groupBy("gram").agg(*sums))
    ends = whole.select("gram", "bad", "good", F.explode(F.array(*[F.substring("gram", -n, n) for n in range(1, order + 2)])).alias("end"))
    # A context is followed by each character once at most, so its rows are few.
    context = Window.partitionBy(F.expr("left(end, length(end) - 1)"))
    seen = [F.sum(c).over(context).alias(f"{c}_seen") for c in ("bad", "good")]
    kinds = [F.sum((F.col(c) > 0).cast("long")).over(context).alias(f"{c}_kinds") for c in ("bad", "good")]
    known = checkpointed(ends.groupBy("end").agg(*sums).select("end", "bad", "good", *seen, *kinds))
    letters, bad, good = known.where("length(end) = 1").agg(F.count(F.lit(1)), F.sum("bad"), F.sum("good")).first()
    if not bad or not good:
        return whole.select("gram", F.lit(0.0).alias("ratio")).limit(0)
    order_first = F.struct(F.length("end").alias("n"), *[c for c in known.columns if c != "end"])
    levels = ends.select("gram", "end").join(known, "end").groupBy("gram").agg(F.array_sort(F.collect_list(order_first)).alias("levels"))

    def chance(kind: str) -> Column:
        def refined(below: Column, x: Column) -> Column:
            weight = x[f"{kind}_kinds"]
            return F.when(x[f"{kind}_seen"] == 0, below).otherwise((x[kind] + weight * below) / (x[f"{kind}_seen"] + weight))

        return F.aggregate("levels", F.lit(1.0 / letters), refined)

    return levels.select("gram", F.log(chance("bad") / chance("good")).alias("ratio"))


def score(urls: DataFrame, order: int) -> DataFrame:
    """``(_url, score)``: the mean log likelihood ratio per character of ``urls``, of which
    ``bad`` blocked and ``good`` allowed examples exist; above 0 a URL is more like blocked
    ones."""
    grams = character_grams(urls, order)
    ratios = checkpointed(likelihood_ratios(grams, order))
    # Rounded, so that the order in which the ratios are added does not show.
    return grams.select("_url", "gram").join(ratios, "gram").groupBy("_url").agg(F.round(F.avg("ratio"), 9).alias("score"))


def calibrate(scored: DataFrame) -> float:
    """The score above which to block: where the share of blocked examples above and of
    allowed ones below is highest together, to a hundredth."""
    bins = scored.groupBy(F.round("score", 2).alias("at")).agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).where("bad + good > 0")
    rows = sorted(bins.collect())  # scores are logs of bounded ratios: a few thousand bins at most
    bad, good = (np.array([r[k] for r in rows], float) for k in ("bad", "good"))
    if not bad.sum() or not good.sum():
        return 0.0
    gain = np.cumsum(good) / good.sum() - np.cumsum(bad) / bad.sum()
    best = int(gain.argmax())
    return float((rows[best]["at"] + rows[min(best + 1, len(rows) - 1)]["at"]) / 2)


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, order: int = 5) -> DataFrame:
    """``pages`` with host, path, rule, verdict and score; columns of these names are replaced."""
    rest = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "score")]
    host, path = host_and_path(F.col("url"))
    ruled = pages.select(*rest, host.alias("host"), path.alias("path"), F.xxhash64("url").alias("_url"))
    ruled = ruled.withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    examples = [F.count_if(F.col("_rule.verdict") == v).alias(c) for v, c in (("block", "bad"), ("allow", "good"))]
    urls = checkpointed(ruled.where("host != ''").groupBy("_url", "url").agg(*examples))
    scores = checkpointed(score(urls, order))
    threshold = calibrate(urls.join(scores, "_url"))
    scored = ruled.join(scores, "_url", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    verdict = F.coalesce("_rule.verdict", F.when((F.col("host") != "") & (F.col("score") > threshold), "block").otherwise("allow"))
    return scored.select(*rest, "host", "path", F.col("_rule.rule").alias("rule"), verdict.alias("verdict"), "score")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to fetch each page, by the longest rule that fits or else by its URL's likeness."""
    return judge(load(spark, tables_dir, "pages").select("page_id", "url"))
