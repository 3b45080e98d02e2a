"""A dataset manifest as a tree of digests: one root stands for every row, and a short proof
shows that a row belongs to it.

A row's leaf is the digest of its fields. Within a group (a language, say) the leaves are
ordered by id, and neighbouring digests are hashed in pairs until one is left; a last digest
without a neighbour is hashed alone. The groups' roots, ordered by group, give the root of
the whole in the same way. Digests are SHA-256 in hex, and so is what they are hashed from.

The leaves are cut into aligned blocks of ``WIDTH``. A block keeps each of its levels as one
string of digests of fixed width, so that parents and siblings are substrings. A block's root
is a leaf of the layer above, which is cut into blocks again: every block is one bounded row,
and the number of layers grows with the logarithm of the rows.

NULL fields have a mark of their own, and NULL groups and ids come first. Rows repeated with
the same id are leaves of their own, ordered by their digest. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.graph import checkpointed

HEX = 64
#: Leaves of a block, a power of two, and the levels above them.
WIDTH, HEIGHT = 256, 8


def leaf_digest(fields: Sequence[Column]) -> Column:
    """The digest of a row's fields, each written as its length in bytes, a colon and its value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``_at``, their place in ``_group`` by ``order``, and ``_n``, its size. They are
    sorted over all partitions, and the runs of each partition counted on, so that no group
    has to fit in one task."""
    # The row's number lets rows that are equal in everything else go to several partitions.
    keys = ["_group", *order, "_row"]
    rows = checkpointed(rows).withColumn("_row", F.monotonically_increasing_id())
    rows = checkpointed(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_row"))
    rows = rows.withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", 33))
    runs = rows.groupBy("_group", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_count"))
    group = Window.partitionBy("_group")
    before = F.sum("_count").over(group.orderBy("_part")) - F.col("_count")
    runs = runs.select("_group", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_count").over(group).alias("_n"))
    return rows.join(runs, ["_group", "_part"]).withColumn("_at", F.col("_row") + F.col("_shift"))


def _level_strings(leaves: Column, height: Column) -> Column:
    """The levels of a block from its leaves up, each as one string of digests."""
    pairs = lambda level: F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (2 * HEX)).cast("int"))
    parent = lambda level, i: F.sha2(F.substring(level, i * (2 * HEX) + 1, F.lit(2 * HEX)), 256)
    above = lambda level: F.array_join(F.transform(pairs(level), lambda i: parent(level, i)), "")
    return F.aggregate(F.array_repeat(F.lit(0), height), F.array(leaves), lambda made, _: F.concat(made, F.array(above(F.element_at(made, -1)))))


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of every layer over ``nodes`` (_group, _at, _n, _digest, _held), lowest first.
    In the last one each group is a single block."""
    layers = []
    while True:
        block = F.floor(F.col("_at") / WIDTH).alias("_block")
        held = F.sort_array(F.collect_list(F.struct("_at", "_digest", "_held"))).alias("_nodes")
        blocks = nodes.groupBy("_group", block, "_n").agg(held)
        alone = F.when(F.col("_n") > 1, F.length(F.bin(F.col("_n") - 1))).otherwise(0)
        height = F.when(F.col("_n") > WIDTH, HEIGHT).otherwise(alone).cast("int")
        leaves = F.array_join("_nodes._digest", "")
        layers.append(checkpointed(blocks.withColumn("_levels", _level_strings(leaves, height))))
        if (layers[-1].agg(F.max("_n")).first()[0] or 0) <= WIDTH:
            return layers
        count = F.ceil(F.col("_n") / WIDTH).alias("_n")
        nodes = layers[-1].select("_group", F.col("_block").alias("_at"), count, _root().alias("_digest"), F.lit(0).alias("_held"))


def _root() -> Column:
    return F.element_at("_levels", -1)


def _siblings(at: Column) -> Column:
    """What stands left and right of a node and its ancestors within their pairs, level by level."""
    place = F.pmod(at, F.lit(WIDTH)).cast("int")

    def flanks(level: Column, height: Column) -> Column:
        node = F.call_function("shiftright", place, height)
        beside = lambda i: F.substring(level, i * HEX + 1, F.lit(HEX))
        odd = node % 2 == 1
        return F.struct(F.when(odd, beside(node - 1)).otherwise("").alias("left"), F.when(odd, "").otherwise(beside(node + 1)).alias("right"))

    return F.transform(F.slice("_levels", F.lit(1), F.size("_levels") - 1), flanks)


def _paths(layers: list[DataFrame], tops: DataFrame, names: Sequence[str]) -> DataFrame:
    """Every node of the lowest layer with its siblings up to the root. ``tops`` has one row per
    group: the siblings above it in ``_path`` and the columns ``names``, which its nodes take over."""
    above = tops.withColumn("_block", F.lit(0).cast("long"))
    for blocks in reversed(layers):
        node = lambda x: F.struct(x["_at"].alias("_at"), x["_digest"].alias("_digest"), x["_held"].alias("_held"), F.concat(_siblings(x["_at"]), F.col("_path")).alias("_path"))
        found = blocks.join(above, ["_group", "_block"]).select("_group", *names, F.inline(F.transform("_nodes", node)))
        above = found.withColumnRenamed("_at", "_block")
    return above


def manifest(docs: DataFrame, fields: Sequence[str], id: str = "doc_id", group: str = "lang", carry: Sequence[str] = ()) -> DataFrame:
    """``(id, *carry, leaf, subroot, root, path)`` for every row of ``docs``. ``path`` holds the
    siblings up to the root, of which :func:`folded_root` and :func:`proof_digest` make use."""
    held = F.struct(F.col(id).alias("_id"), *[F.col(c) for c in carry]).alias("_held")
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("_group")
    leaves = docs.select(named, F.col(id).alias("_id"), leaf_digest([F.col(f) for f in fields]).alias("_digest"), held)
    layers = _layers(_placed(leaves, ["_id", "_digest"]))
    # The groups' roots are the leaves of one more tree.
    roots = layers[-1].select(F.lit("").alias("_group"), _root().alias("_digest"), F.col("_group").alias("_held"))
    upper = _layers(_placed(roots, ["_held"]))
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    top = _paths(upper, upper[-1].select("_group", _root().alias("root"), nothing.alias("_path")), ["root"])
    tops = top.select(F.col("_held").alias("_group"), F.col("_digest").alias("subroot"), "root", "_path")
    rows = _paths(layers, checkpointed(tops), ["subroot", "root"])
    return rows.select(
        F.col("_held._id").alias(id), *[F.col(f"_held.{c}").alias(c) for c in carry],
        F.col("_digest").alias("leaf"), "subroot", "root", F.col("_path").alias("path"),
    )


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along its siblings: the manifest's, if nothing was changed."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)
