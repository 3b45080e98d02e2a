"""Connected components of linked records, for groups of any size and chains of any length.

Links are kept as an edge table ``(child, parent)`` with ``child > parent`` and rewritten
by two alternating steps until nothing changes:

* every neighbour above a node is tied to the smallest node that node knows (large star);
* every node and all smaller nodes it knows are tied to the smallest of them (small star).

Each step keeps the components and never adds rows beyond one per edge and node, and the
number of rounds grows with the logarithm of the longest chain. Minima are aggregated
map-side, so a node with very many links is not gathered anywhere. They are checkpointed
before they are joined back, which leaves both join inputs plain shuffles that adaptive
execution can split when one node holds many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.tables import ensure_checkpoint_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder, its lineage cut there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _edges(a, b, rows: DataFrame) -> DataFrame:
    ordered = rows.select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent"))
    return ordered.where("child > parent").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    down = edges.groupBy(F.col("child").alias("node")).agg(F.min("parent").alias("low"))
    up = edges.select(F.col("parent").alias("node"), F.col("parent").alias("low")).distinct()
    lowest = checkpointed(up.join(down.withColumnRenamed("low", "_below"), "node", "left").select("node", F.coalesce("_below", "low").alias("low")))
    return edges.join(lowest, edges.parent == lowest.node).select("child", F.col("low").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = checkpointed(edges.groupBy(F.col("child").alias("node")).agg(F.min("parent").alias("low")))
    tied = edges.join(lowest, edges.child == lowest.node).select("parent", "low").where("parent > low")
    return tied.select(F.col("parent").alias("child"), F.col("low").alias("parent")).union(
        lowest.select(F.col("node").alias("child"), F.col("low").alias("parent"))
    )


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node that ``links`` ties to another one:
    ``component`` is the smallest node reachable. NULL ends and self-links tie nothing."""
    edges = checkpointed(_edges(F.col(a), F.col(b), links.where(F.col(a).isNotNull() & F.col(b).isNotNull())))
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("child", "parent") % 1_000_003)).first()
        if state == before or not state[0]:
            break
        before = state
        starred = checkpointed(_large_star(edges).distinct())
        edges = checkpointed(_small_star(starred).distinct())
    roots = edges.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return edges.select(F.col("child").alias("node"), F.col("parent").alias("component")).union(roots)


def connected_components(nodes: DataFrame, memberships: DataFrame, node: str, group: str) -> DataFrame:
    """``(node, component)`` for every distinct node of ``nodes``: ``component`` is the
    smallest node value among all nodes reachable through shared groups.

    ``memberships`` holds ``(group, node)`` rows; NULL groups link nothing. A group's
    members are each tied to its smallest one, never to each other."""
    members = checkpointed(memberships.where(F.col(group).isNotNull()).select(group, node).distinct())
    # A group with a single member links nothing.
    first = members.groupBy(group).agg(F.min(node).alias("_first"), F.max(node).alias("_last"))
    first = checkpointed(first.where("_first < _last").drop("_last"))
    found = checkpointed(link_components(members.join(first, group), node, "_first"))
    every = nodes.select(node).distinct()
    return every.join(found, every[node] == found["node"], "left").select(
        every[node], F.coalesce(found["component"], every[node]).alias("component")
    )
