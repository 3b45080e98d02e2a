"""Packing tokenized documents into few training sequences of a fixed size.

Only lengths decide what fits together, and there are at most as many lengths as the
capacity, so the packing is planned on the table of lengths and their counts: items above
a third of the capacity are matched greedily, the longest with the longest that fits, at
most two to a sequence; smaller ones, longest first, go where they leave the least room.
Sequences that look alike are planned together, so the plan stays small however many
documents there are, and each item finds its place by its rank among items of its length.
Ranks are counted in buckets, so that no length gathers its items in one task.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.bpe import encoder, vocabulary_text
from cohortlens.operators.graph import checkpointed
from cohortlens.sources.tables import load


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where items go, given how many there are of each length from 1 to ``capacity``.

    Returns (length, first rank, last rank, items per sequence, first sequence, offset):
    the items of that length with these ranks fill consecutive sequences from the offset."""
    left = {n: c for n, c in counts.items() if c}
    rank = dict.fromkeys(left, 0)
    plan: list[tuple[int, int, int, int, int, int]] = []
    room: list[tuple[int, int, int]] = []  # (free tokens, first sequence, how many), sorted
    used = 0

    def put(length: int, items: int, each: int, sequence: int, offset: int) -> None:
        plan.append((length, rank[length], rank[length] + items - 1, each, sequence, offset))
        rank[length] += items
        left[length] -= items

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        at = bisect_left(large, capacity - longest + 1) - 1
        mate = large[at] if at >= 0 else 0
        many = left[longest] // 2 if mate == longest else min(left[longest], left.get(mate, 0)) if mate else left[longest]
        if mate == longest and not many:  # a single one is left: the next shorter length is its mate
            mate = large[at - 1] if at > 0 else 0
            many = 1
        put(longest, many, 1, used, 0)
        if mate:
            put(mate, many, 1, used, longest)
        if free := capacity - longest - mate:
            insort(room, (free, used, many))
        used += many
        large = [n for n in large if left[n]]
    for length in sorted((n for n in left if left[n]), reverse=True):
        while left[length]:
            at = bisect_left(room, (length,))
            if at == len(room):
                many = -(-left[length] // (capacity // length))
                insort(room, (capacity, used, many))
                used += many
                at = len(room) - 1
            free, first, many = room.pop(at)
            each = min(free // length, left[length])
            filled = min(many, left[length] // each)
            put(length, filled * each, each, first, capacity - free)
            if free > each * length:
                insort(room, (free - each * length, first, filled))
            if many > filled:
                insort(room, (free, first + filled, many - filled))
    return plan


def pack(items: DataFrame, length: str, order: list[str], capacity: int) -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``: every row placed in a sequence, without
    gaps or overlaps. Lengths must lie between 1 and ``capacity``. ``order`` names columns
    that tell rows apart; repeated rows each get a place of their own."""
    salted = checkpointed(items.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(256))))
    counts = checkpointed(salted.groupBy(F.col(length).alias("_length"), "_bucket").agg(F.count(F.lit(1)).alias("_n")))
    totals = {r[0]: r[1] for r in counts.groupBy("_length").agg(F.sum("_n")).collect()}  # one row per length
    plan = plan_packing(totals, capacity)
    spark = items.sparkSession
    places = spark.createDataFrame(
        pd.DataFrame(plan or np.empty((0, 6), int), columns=["_length", "_from", "_to", "_each", "_first", "_at"]).astype("int64"),
        "_length long, _from long, _to long, _each long, _first long, _at long",
    )
    before = Window.partitionBy("_length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(length, "_bucket").orderBy(*order)
    ranked = salted.withColumn("_rank", F.row_number().over(within) - 1)
    ranked = ranked.join(F.broadcast(starts), (F.col(length) == starts["_length"]) & (ranked["_bucket"] == starts["_bucket"]))
    ranked = ranked.select(*items.columns, (F.col("_rank") + F.col("_start")).alias("_rank"))
    # At most a few rows for each length up to the capacity, whatever the number of items.
    placed = ranked.join(
        F.broadcast(places), (F.col(length) == F.col("_length")) & F.col("_rank").between(F.col("_from"), F.col("_to"))
    )
    nth = F.col("_rank") - F.col("_from")
    sequence = (F.col("_first") + F.floor(nth / F.col("_each"))).cast("long")
    return placed.select(*items.columns, sequence.alias("sequence_id"), (F.col("_at") + nth % F.col("_each") * F.col(length)).alias("offset"))


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, piece, start, length, ids): each text's token ids and the end token, cut only
    where they exceed ``capacity``. ``ids`` holds little-endian unsigned 32-bit numbers. A
    NULL or empty text is its end token alone."""
    end = np.uint32(end_id).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [x + end for x in encode.ids(part.column(1).to_pylist())]
                places = [(row, i) for row, x in enumerate(ids) for i in range(-(-len(x) // (4 * capacity)))]
                pieces = [ids[row][4 * i * capacity : 4 * (i + 1) * capacity] for row, i in places]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array([row for row, _ in places], pa.int64())),
                        pa.array([i for _, i in places], pa.int32()),
                        pa.array([i * capacity for _, i in places], pa.int64()),
                        pa.array(pieces, pa.binary()),
                        pa.array([len(x) // 4 for x in pieces], pa.int64()),
                    ],
                    names=["id", "piece", "start", "ids", "length"],
                )

    kind = docs.schema[id].dataType.simpleString()
    pieces = docs.select(id, text).mapInArrow(cut, f"id {kind}, piece int, start long, ids binary, length long")
    return pieces.select(F.col("id").alias(id), "piece", "start", "length", "ids")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 4096 tokens."""
    return pack_documents(load(spark, tables_dir, "documents"))


def pack_documents(docs: DataFrame, capacity: int = 4096) -> DataFrame:
    """One row per piece of a document: where its tokens lie, and a checksum of them."""
    pieces = token_pieces(docs, vocabulary_text("word_bpe_49k.json"), capacity, end_id=1)
    sums = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    packed = pack(sums, "length", ["doc_id", "piece", "ids_crc32"], capacity)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
