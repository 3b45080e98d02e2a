"""Finding records that denote one person (or thing) without a shared id or labelled pairs.

How much a field tells is learned from the table. Two records that agree on a value speak for
a match by how seldom chance makes records agree on it, so a rare name tells more than a
common one. How often records of one person agree on a field, and how many such pairs there
are, is found by expectation maximisation: pairs are weighted by the present guess, the guess
is renewed from the weighted pairs, and so on until it stands. A NULL on either side tells
nothing.

Only records that share a block are compared: the values of a few fields that together are so
rare that chance would give them to ``max_chance`` records at most. What many share by chance
is no evidence by itself, so blocks stay small however large the table is, and common values
are never paired.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.graph import checkpointed
from cohortlens.operators.skew import join_summary


def _with_counts(records: DataFrame, id: str, fields: Sequence[str]) -> DataFrame:
    """``records`` (``id`` and text ``fields``) with ``n``: per field the number of records that
    hold the same value."""
    cells = records.select(id, F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])).alias("c"))
    cells = cells.select(id, "c.field", "c.value").where("value is not null")
    counts = checkpointed(cells.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n")))
    counted = join_summary(cells, counts, ["field", "value"], F.col(id), "inner")
    held = counted.groupBy(id).agg(F.map_from_entries(F.collect_list(F.struct("field", "n"))).alias("n"))
    return records.join(held, id)


def candidate_pairs(records: DataFrame, id: str, blocks: Sequence[Sequence[str]], total: int, max_chance: float = 1.0) -> DataFrame:
    """``(a, b)``, structs of the records that share a block, each pair once with ``a`` first by id."""

    def key(block: Sequence[str]) -> Column:
        chance = reduce(lambda x, f: x * F.col("n")[f] / total, block, F.lit(float(total)))
        return F.when(chance <= max_chance, F.xxhash64(*block))

    keyed = records.withColumn("keys", F.array(*map(key, blocks)))
    filed = checkpointed(keyed.select(F.struct(*keyed.columns).alias("r"), F.posexplode("keys").alias("block", "key")).where("key is not null"))
    pairs = filed.select("block", "key", F.col("r").alias("a")).join(filed.select("block", "key", F.col("r").alias("b")), ["block", "key"])
    # A pair that shares several blocks is taken from the first of them.
    shared = F.array_position(F.zip_with("a.keys", "b.keys", lambda x, y: F.coalesce(x == y, F.lit(False))), True)
    return pairs.where((F.col(f"a.{id}") < F.col(f"b.{id}")) & (shared == F.col("block") + 1)).select("a", "b")


def match_pairs(
    records: DataFrame, id: str, fields: Sequence[str], blocks: Sequence[Sequence[str]], max_rounds: int = 50, tolerance: float = 1e-4
) -> DataFrame:
    """``(id_a, id_b, match_probability)`` for every pair of ``records`` that shares a block.
    ``records`` has one row per ``id``, and its ``fields`` are texts ready to be compared."""
    records = checkpointed(records.select(id, *fields))
    total = records.count()
    none = records.select(F.col(id).alias("id_a"), F.col(id).alias("id_b"), F.lit(0.0).alias("match_probability")).limit(0)
    if total < 2:
        return none
    counted = checkpointed(_with_counts(records, id, fields))
    # The chance that two records agree on a field at all.
    agree_at_random = counted.select(*[(F.sum(F.col("n")[f]) / F.count(F.col("n")[f]) / total).alias(f) for f in fields]).first()
    known = lambda f: F.col(f"a.{f}").isNotNull() & F.col(f"b.{f}").isNotNull()
    same = lambda f: F.when(known(f), F.when(F.col(f"a.{f}") == F.col(f"b.{f}"), F.log(total / F.col("a.n")[f])).otherwise(-1.0))
    # Per field: how rare the value is on which the two agree, -1 where they differ, else NULL.
    compared = candidate_pairs(counted, id, blocks, total).select(
        F.col(f"a.{id}").alias("id_a"), F.col(f"b.{id}").alias("id_b"), *[same(f).alias(f) for f in fields]
    )
    compared = checkpointed(compared)

    def probability(share: float, agreeing: Mapping[str, float]) -> Column:
        odds = F.log(F.lit(share))
        for f in fields:
            apart = F.log(F.lit((1 - agreeing[f]) / max(1 - (agree_at_random[f] or 0.0), 1e-9)))
            told = F.when(F.col(f) < 0, apart).otherwise(F.log(F.lit(agreeing[f])) + F.col(f))
            odds = odds + F.coalesce(told, F.lit(0.0))
        return 1 / (1 + F.exp(-odds))

    share, agreeing = 1 / total / 1000, dict.fromkeys(fields, 0.9)
    for _ in range(max_rounds):
        weighed = compared.withColumn("p", probability(share, agreeing))
        found = weighed.agg(
            F.sum("p").alias("_all"),
            *[F.sum(F.when(F.col(f) >= 0, F.col("p"))).alias(f"{f}_same") for f in fields],
            *[F.sum(F.when(F.col(f).isNotNull(), F.col("p"))).alias(f"{f}_known") for f in fields],
        ).first()
        if not found["_all"]:
            return none
        # One more pair on either side keeps few pairs from making a field certain.
        renewed = {f: ((found[f"{f}_same"] or 0.0) + 1) / ((found[f"{f}_known"] or 0.0) + 2) for f in fields}
        moved = max(abs(renewed[f] - agreeing[f]) for f in fields)
        share, agreeing = found["_all"] / (total * (total - 1) / 2), renewed
        if moved < tolerance:
            break
    return compared.select("id_a", "id_b", probability(share, agreeing).alias("match_probability"))
