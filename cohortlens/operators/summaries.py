"""Groups of members kept as summaries of bounded size, from which overlaps are estimated.

A summary (a theta sketch) holds the members with the smallest hashes: all of them in a small
group, at most ``2 ** size`` in a large one. Summaries of separate deliveries merge into that of
all of them, in any order and however often one is added, so a group is kept up to date
without reading its earlier members again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.versioned import commit_version, read_latest

#: Overlaps are off by about 1.1% of all members of the two groups (one standard error).
SIZE = 13


def add_members(members: DataFrame, group: str, member: str, root: str, size: int = SIZE) -> DataFrame:
    """Merge ``members`` into the summaries stored under ``root`` and return these:
    ``(group, summary)``. Earlier members are not read, only their summaries."""
    fresh = members.groupBy(group).agg(F.theta_sketch_agg(member, size).alias("summary"))
    stored = read_latest(members.sparkSession, root)
    every = fresh if stored is None else stored.unionByName(fresh)
    return commit_version(every.groupBy(group).agg(F.theta_union_agg("summary", size).alias("summary")), root)


def overlaps(summaries: DataFrame, group: str, groups: int) -> DataFrame:
    """``(group, later, members, shared)`` for every group and each one above it: the estimated
    members of the first, and of both. ``group`` is a whole number.

    All summaries are broadcast, so there may be no more than ``groups`` of them."""
    found = summaries.count()
    if found > groups:
        raise ValueError(f"{found} summaries, but only {groups} were expected")
    last = summaries.agg(F.max(group)).first()[0]
    members = F.theta_sketch_estimate("summary").alias("members")
    one = summaries.where(F.col(group) < last) if found else summaries
    one = one.repartition(max(found, 1), group).select(group, members, F.col("summary").alias("_one"))
    one = one.withColumn("later", F.explode(F.sequence(F.col(group) + 1, F.lit(last or 0))))
    other = F.broadcast(summaries.select(F.col(group).alias("later"), F.col("summary").alias("_other")))
    shared = F.theta_sketch_estimate(F.theta_intersection("_one", "_other")).alias("shared")
    return one.join(other, "later").select(group, "later", "members", shared)
