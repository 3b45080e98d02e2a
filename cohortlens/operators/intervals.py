"""Ordered per-entity computations over intervals, written to survive a hot entity.

Running aggregates, predecessors and interval merges are naturally windows partitioned by
the entity. A window puts every row of one partition key into one task, so an entity that
holds a large share of all rows would make one task do that share of the work. The
functions here partition by ``(entity, bucket)`` instead, where the bucket (a year of the
ordering date) is monotone in the ordering. Each row gets its within-bucket result from a
window over its bucket, and the contribution of all earlier buckets from a summary with
one row per ``(entity, bucket)``. The summary is small: its size is bounded by the number
of buckets per entity, not by the entity's row count. With many entities it is still long,
and its estimated size is that of compressed files, so it is merged with the rows and never
sent whole to the driver for a broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "max": F.max}


def running(
    df: DataFrame,
    entity: Sequence[str],
    bucket: str,
    order: Sequence[Column],
    value: Column,
    how: str = "sum",
    inclusive: bool = True,
    out: str = "_running",
) -> DataFrame:
    """Add ``out``: the running ``how`` (``sum`` or ``max``) of ``value`` over each entity's
    rows ordered by ``(bucket, *order)``, including the current row when ``inclusive``.

    ``order`` must make the order total within a bucket. A running sum over no rows is 0
    and a running max over no rows is NULL."""
    return running_many(df, entity, bucket, order, {out: (value, how)}, inclusive)


def running_many(
    df: DataFrame,
    entity: Sequence[str],
    bucket: str,
    order: Sequence[Column],
    outputs: Mapping[str, tuple[Column, str]],
    inclusive: bool = True,
) -> DataFrame:
    """Several running aggregates over the same order in one pass: ``outputs`` maps each
    new column to ``(value, how)``. One window over the buckets, one summary of the
    buckets and one join, however many aggregates."""
    keys = [*entity, bucket]
    last = Window.currentRow if inclusive else -1
    w_in = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    w_prev = Window.partitionBy(*entity).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    names = list(outputs)
    local = df.select("*", *[_AGGS[how](value).over(w_in).alias(f"_local{i}") for i, (value, how) in enumerate(outputs.values())])
    totals = df.groupBy(*keys).agg(*[_AGGS[how](value).alias(f"_total{i}") for i, (value, how) in enumerate(outputs.values())])
    prefix = totals.select(
        *keys, *[_AGGS[how](f"_total{i}").over(w_prev).alias(f"_before{i}") for i, (_, how) in enumerate(outputs.values())]
    )
    joined = local.join(prefix.hint("merge"), keys, "inner")
    combined = []
    for i, (name, (_, how)) in enumerate(zip(names, outputs.values())):
        before, here = F.col(f"_before{i}"), F.col(f"_local{i}")
        if how == "sum":
            combined.append((F.coalesce(before, F.lit(0)) + F.coalesce(here, F.lit(0))).alias(name))
        else:
            combined.append(F.greatest(before, here).alias(name))
    return joined.select(*df.columns, *combined)


def previous_row(
    df: DataFrame,
    entity: Sequence[str],
    bucket: str,
    order: Sequence[str],
    carry: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each column of ``carry``: its value on the entity's previous
    row in the order ``(bucket, *order)``, NULL on the entity's first row.

    ``order`` names columns making the order total within a bucket. The first row of a
    bucket takes the last row of the nearest earlier non-empty bucket."""
    keys = [*entity, bucket]
    w_in = Window.partitionBy(*keys).orderBy(*order)
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in carry])
    local = df.select("*", *[F.lag(c).over(w_in).alias(f"_lag_{c}") for c in carry], F.row_number().over(w_in).alias("_pos"))
    last_rows = df.groupBy(*keys).agg(F.max(packed).alias("_last"))
    w_prev = Window.partitionBy(*entity).orderBy(bucket)
    carried = F.struct(*[F.col(f"_last._v_{c}") for c in carry])  # the order has done its part
    boundary = last_rows.select(*keys, carried.alias("_last")).select(*keys, F.lag("_last").over(w_prev).alias("_prev_last"))
    joined = local.join(boundary.hint("merge"), keys, "inner")
    outs = [
        F.when(F.col("_pos") == 1, F.col(f"_prev_last._v_{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"{prefix}{c}")
        for c in carry
    ]
    has_prev = (F.col("_pos") > 1) | F.col("_prev_last").isNotNull()
    return joined.select(*df.columns, *outs, has_prev.alias(f"{prefix}exists"))


def neighbours(
    df: DataFrame, entity: Sequence[str], bucket: str, order: Sequence[str], before: Sequence[str], after: Sequence[str]
) -> DataFrame:
    """Add where each row stands among its entity's rows in the order ``(bucket, *order)``:
    ``rows_before`` counts the earlier ones, ``first_<o>`` is the first row's leading ``order``
    column, ``prev_<c>`` the previous row's value of each column of ``before``, and ``next_<c>``
    the next row's of each of ``after``. NULL where there is no such row.

    One window over the buckets and one summary of them give all of it, so the rows are
    joined once however much is asked for."""
    keys = [*entity, bucket]
    w_in = Window.partitionBy(*keys).orderBy(*order)
    w_all = Window.partitionBy(*entity).orderBy(bucket)
    local = df.select(
        "*",
        (F.row_number().over(w_in) - 1).alias("_pos"),
        F.lead(F.lit(True), 1, False).over(w_in).alias("_more"),
        *[F.lag(c).over(w_in).alias(f"_lag_{c}") for c in before],
        *[F.lead(c).over(w_in).alias(f"_lead_{c}") for c in after],
    )
    packed = F.struct(*order, *[F.col(c).alias(f"_v_{c}") for c in dict.fromkeys([*before, *after])])
    ends = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(packed).alias("_low"), F.max(packed).alias("_high"))
    around = ends.select(
        *keys,
        F.coalesce(F.sum("_n").over(w_all.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"),
        F.first(f"_low.{order[0]}").over(w_all).alias(f"first_{order[0]}"),
        F.lag("_high").over(w_all).alias("_prev"),
        F.lead("_low").over(w_all).alias("_next"),
    )
    return local.join(around.hint("merge"), keys).select(
        *df.columns,
        (F.col("_earlier") + F.col("_pos")).alias("rows_before"),
        f"first_{order[0]}",
        *[F.when(F.col("_pos") == 0, F.col(f"_prev._v_{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}") for c in before],
        *[F.when(F.col("_more"), F.col(f"_lead_{c}")).otherwise(F.col(f"_next._v_{c}")).alias(f"next_{c}") for c in after],
    )


def merge_intervals(df: DataFrame, entity: Sequence[str], start: str, end: str, gap_days: int = 1) -> DataFrame:
    """The entity's intervals merged into spells: ``(entity, spell_number, start, end,
    intervals)``, numbered from 1 by start. Intervals join one spell when one starts no later
    than ``gap_days`` after the latest end seen so far, transitively. Rows must have non-null
    ``start <= end``.

    Intervals are merged within each start year first. What is left of a year are intervals
    apart from each other, at most one for every two days, so the second merge over the whole
    entity stays small however many rows the entity has."""
    ent = list(entity)
    local = df.select(*ent, start, end, F.year(start).alias("_bucket"), F.lit(1).cast("long").alias("intervals"))
    yearly = _merged(local, [*ent, "_bucket"], start, end, gap_days)
    return _merged(yearly, ent, start, end, gap_days).select(*ent, F.col("_spell").cast("int").alias("spell_number"), start, end, "intervals")


def _merged(df: DataFrame, keys: Sequence[str], start: str, end: str, gap_days: int) -> DataFrame:
    in_order = Window.partitionBy(*keys).orderBy(start)
    seen = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(seen.isNull() | (F.col(start) > F.date_add(seen, gap_days)), 1).otherwise(0)
    flagged = df.select(*keys, start, end, "intervals", opens.alias("_opens"))
    numbered = flagged.withColumn("_spell", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_spell").agg(
        F.min(start).alias(start), F.max(end).alias(end), F.sum("intervals").alias("intervals")
    )


def overlap_summary(df: DataFrame, entity: Sequence[str], start: str, end: str, tie: str) -> DataFrame:
    """Per entity: ``overlapping_pairs``, the unordered pairs of its intervals sharing a day
    (both ends inclusive), and ``max_concurrent``, the most intervals covering one day.
    Rows must have non-null ``start <= end`` and distinct ``tie`` values.

    No pair is ever formed. In the order (start, tie), interval i overlaps exactly the
    later intervals starting on or before its end, so its later partners number
    N(end_i) - pos_i, where N(d) counts intervals starting on or before d and pos_i is
    i's 1-based position. Both are running counts over a merged stream of start and end
    events, and the concurrency is a running sum of +1 at starts and -1 at ends."""
    ent = list(entity)
    starts = df.select(
        *ent,
        F.col(start).alias("_date"),
        F.lit(0).alias("_kind"),
        F.col(tie).alias("_tie"),
        F.lit(1).alias("_step"),
    )
    ends = df.select(
        *ent,
        F.col(end).alias("_date"),
        F.lit(1).alias("_kind"),
        F.col(tie).alias("_tie"),
        F.lit(-1).alias("_step"),
    )
    events = starts.unionByName(ends).withColumn("_bucket", F.year("_date"))
    order = [F.col("_date"), F.col("_kind"), F.col("_tie")]
    # Starts on a day come before ends on that day: intervals touching on one day overlap.
    counted = running_many(
        events,
        ent,
        "_bucket",
        order,
        {"_open": (F.col("_step"), "sum"), "_starts": (F.when(F.col("_kind") == 0, 1).otherwise(0), "sum")},
    )
    # The sum of N(end_i) - pos_i is the sum of N over all ends minus the sum over all starts.
    at_start = F.col("_kind") == 0
    return counted.groupBy(*ent).agg(
        F.sum(F.when(at_start, -F.col("_starts")).otherwise(F.col("_starts"))).cast("long").alias("overlapping_pairs"),
        F.max(F.when(at_start, F.col("_open"))).cast("int").alias("max_concurrent"),
    )
