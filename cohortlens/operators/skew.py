"""Joining many rows per key to one summary row per key when a few keys are very heavy.

Joining every row back to its key's summary (an anchor, a first attribute, a known-id
marker) shuffles both sides by the key, so all rows of a key holding a third of the
table meet in one task. Adaptive execution can split such a partition only when both
join inputs come straight from a shuffle, which a summary produced by an aggregate does
not. This join finds the heavy keys itself: those with more rows than one task should
take. Rows of a heavy key are spread over salts in proportion to its count, and its summary
row is copied once per salt; every other key joins as usual with salt 0.

The heavy keys are broadcast. A key is only heavy when it also holds more than one part in
``max_hot_keys`` of all rows, so there can never be more heavy keys than that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def heavy_keys(rows: DataFrame, keys: Sequence[str], rows_per_task: int, max_hot_keys: int) -> DataFrame:
    """The keys (NULL ones excluded) with more rows than a task should take, each with
    ``_salts``, the number of tasks to spread it over."""
    present = F.lit(True)
    for c in keys:
        present = present & F.col(c).isNotNull()
    total = rows.agg(F.count(F.lit(1)).alias("_all")).scalar()
    counts = rows.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    share = F.greatest(F.lit(rows_per_task), F.ceil(total / F.lit(max_hot_keys)))
    return counts.where(F.col("_n") > share).select(*keys, F.ceil(F.col("_n") / share).cast("int").alias("_salts"))


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    spread: Column,
    how: str = "left",
    rows_per_task: int = 100_000,
    max_hot_keys: int = 100_000,
    counted: DataFrame | None = None,
) -> DataFrame:
    """``rows`` joined (``inner`` or ``left``) to ``summary`` on ``keys``, which are unique
    in ``summary``. ``spread`` is a row expression that varies within a key (for example
    a row id) and picks the salt of a heavy key's row. Output columns: those of ``rows``
    followed by the summary's non-key columns. Heavy keys are looked for in ``counted`` where it
    is given: rows with the same keys that cost less to read than ``rows``."""
    keys = list(keys)
    hot = F.broadcast(heavy_keys(rows if counted is None else counted, keys, rows_per_task, max_hot_keys))
    salts = F.coalesce("_salts", F.lit(1))
    salted_rows = rows.join(hot, keys, "left").withColumn("_salt", F.pmod(F.xxhash64(spread), salts).cast("int")).drop("_salts")
    copies = summary.join(hot, keys, "left").select(
        *summary.columns, F.explode(F.sequence(F.lit(0), salts - 1)).alias("_salt")
    )
    extra = [c for c in summary.columns if c not in keys]
    return salted_rows.join(copies, [*keys, "_salt"], how).select(*rows.columns, *extra)
