"""Table profiling: row, non-null and distinct counts, repeated rows and keys, top-k groups.

All of these are aggregates, so Spark combines rows map-side before any shuffle and a hot
key never lands whole in one task. Distinct counts are exact (``countDistinct``) unless a
function says otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def record_count(df: DataFrame, name: str = "records") -> DataFrame:
    """One row: the number of rows, repeats and rows with nulls included."""
    return df.agg(F.count(F.lit(1)).cast("long").alias(name))


def distinct_count(df: DataFrame, key: Column | str, name: str) -> DataFrame:
    """One row: the number of distinct non-null values of ``key``."""
    return df.agg(F.countDistinct(key).cast("long").alias(name))


def approx_distinct_count(df: DataFrame, key: Column | str, name: str, rsd: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ estimate of the distinct non-null values of ``key``.

    With ``rsd=0.01`` the sketch has 2^14 registers per group and is merged map-side,
    so the shuffle carries one small sketch per partition instead of the values."""
    return df.agg(F.approx_count_distinct(key, rsd).cast("long").alias(name))


def group_count(df: DataFrame, by: Mapping[str, Column], value: Column | str, name: str) -> DataFrame:
    """One row per group of ``by``: the number of rows whose ``value`` is non-null (repeats
    included); a group with only nulls gets 0."""
    return df.groupBy(*[c.alias(k) for k, c in by.items()]).agg(F.count(value).cast("long").alias(name))


def top_groups(
    df: DataFrame,
    keys: Sequence[str],
    measure: Column,
    name: str,
    k: int,
    tie_keys: Sequence[Column] | None = None,
    rank: str | None = None,
) -> DataFrame:
    """The ``k`` groups of ``keys`` with the largest ``measure``, sorted by it descending and
    then by ``tie_keys`` (default: the keys ascending, nulls first), which also decides
    ties at the cutoff.

    Spark plans the sort and limit as ``TakeOrderedAndProject``: each partition keeps its
    own top ``k`` and only those rows reach the final task. ``rank`` adds a 1-based
    position column in output order, computed over the ``k`` rows only."""
    grouped = df.groupBy(*keys).agg(measure.alias(name))
    order = [F.col(name).desc()] + list(tie_keys if tie_keys is not None else [F.col(c).asc() for c in keys])
    top = grouped.orderBy(*order).limit(k)
    if rank is None:
        return top
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank), *top.columns).orderBy(
        rank
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and top-level column: ``row_count``, ``non_null_count`` and
    ``distinct_count`` (exact, typed comparison; lists compare element by element).

    Every column is read on its own and reduced to its values and how often each occurs, so a
    task holds the distinct values of one column only. Several distinct counts in one aggregate
    would copy each row once per column and hold values as wide as a row. A table's columns of
    one type share a shuffle, which keeps the number of stages small."""
    columns = [(table, f) for table, df in tables.items() for f in df.schema.fields]
    alike: dict[tuple[str, str], list[DataFrame]] = {}
    for i, (table, f) in enumerate(columns):
        cells = tables[table].select(F.lit(i).cast("long").alias("column"), F.col(f"`{f.name}`").alias("value"))
        alike.setdefault((table, f.dataType.simpleString()), []).append(cells)
    every = next(iter(tables.values())).sparkSession.range(len(columns))  # an empty column has no values
    counts = every.select(F.col("id").alias("column"), F.lit(0).cast("long").alias("n"), F.lit(False).alias("known"))
    for same in alike.values():
        values = reduce(DataFrame.union, same).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
        counts = counts.union(values.select("column", "n", F.col("value").isNotNull()))
    found = counts.groupBy("column").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("non_null_count"),
        F.count_if(F.col("known")).alias("distinct_count"),
    )
    name = lambda names: F.element_at(F.array(*map(F.lit, names)), F.col("column").cast("int") + 1)
    table_name, column_name = name([table for table, _ in columns]), name([f.name for _, f in columns])
    return found.select(table_name.alias("table_name"), column_name.alias("column_name"), "row_count", "non_null_count", "distinct_count")


def duplicate_report(df: DataFrame, table: str, key: str) -> DataFrame:
    """One row for ``table``: ``row_count``, ``distinct_rows`` (nulls equal to nulls),
    ``repeated_keys`` (non-null key values on more than one row) and ``conflicting_keys``
    (non-null key values whose rows are not all identical).

    Two aggregates: rows grouped by all columns (exact copies merge map-side), then those
    distinct rows grouped by the key."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    variants = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_key = variants.groupBy(F.col(f"`{key}`").alias("_key")).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_variants")
    )
    return per_key.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum("_variants"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count(F.when(F.col("_key").isNotNull() & (F.col("_rows") > 1), True)).cast("long").alias("repeated_keys"),
        F.count(F.when(F.col("_key").isNotNull() & (F.col("_variants") > 1), True))
        .cast("long")
        .alias("conflicting_keys"),
    )


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (rows tied on both are
    expected to be exact copies, of which one is kept). Rows with a NULL key form one group.

    The row travels as a struct led by ``order``, and ``max`` of that struct is an
    aggregate: a docket delivered many times is reduced map-side."""
    others = [c for c in df.columns if c not in (key, order)]
    packed = F.struct(F.col(order).alias(order), *[F.col(f"`{c}`") for c in others])
    latest = df.groupBy(key).agg(F.max(packed).alias("_row"))
    return latest.select(*[F.col(key) if c == key else F.col(f"_row.`{c}`").alias(c) for c in df.columns])
