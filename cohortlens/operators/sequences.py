"""Sequences of items that many entities pass through in the same order.

Paths are lengthened one item at a time. For every entity and path that it contains, only the
place where the path first ends is kept, and a longer path ends at the next occurrence of its
last item. Only paths common enough are lengthened further, as a longer path is never more
common than its beginning.

An entity's occurrences are filed by blocks of places, each with the item's next occurrence, so
a very long sequence is spread over many tasks and a path meets one block of it, not all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.graph import checkpointed
from cohortlens.operators.intervals import previous_row


def frequent_paths(steps: DataFrame, entity: str, place: str, item: str, least: int, block: int = 1000) -> DataFrame:
    """``(path, entities)``: every sequence of two or more items that at least ``least`` entities
    contain, with or without others between, and how many do. ``steps`` has one row per entity
    and ``place``, which counts from 1."""
    first = checkpointed(steps.groupBy(entity, item).agg(F.min(place).alias("_end")))
    common = checkpointed(first.groupBy(item).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least).select(item))
    seen = steps.select(entity, item, place).join(common, item, "left_semi").withColumn("_block", F.expr(f"{place} div {100 * block}"))
    seen = previous_row(seen, [entity, item], "_block", [place], [place])
    # The next occurrence after any place from ``_after`` on.
    after = F.coalesce(f"prev_{place}", F.lit(0)).cast("long")
    span = F.expr(f"sequence(_after div {block}, ({place} - 1) div {block})")
    following = seen.select(entity, item, after.alias("_after"), place).withColumn("_block", F.explode(span))
    following = checkpointed(following)

    paths = first.join(common, item, "left_semi").select(entity, F.array(item).alias("path"), "_end")
    found = []
    while True:
        here = paths.withColumn("_block", F.expr(f"_end div {block}")).join(following, [entity, "_block"])
        here = here.where((F.col("_after") <= F.col("_end")) & (F.col("_end") < F.col(place)))
        longer = checkpointed(here.select(entity, F.concat("path", F.array(item)).alias("path"), F.col(place).alias("_end")))
        found.append(checkpointed(longer.groupBy("path").agg(F.count(F.lit(1)).alias("entities")).where(F.col("entities") >= least)))
        if found[-1].isEmpty():
            break
        paths = longer.join(found[-1], "path", "left_semi")
    out = found[0]
    for more in found[1:-1]:
        out = out.unionByName(more)
    return out
