"""Cohort anchors: each entity's first start date and the attributes of its first spell.

The anchor is an aggregate, not a window. ``groupBy(id).agg(min(...))`` combines rows
map-side before the shuffle, so an entity holding a third of all rows sends one partial
row per input partition instead of landing all its rows in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID = "id_bioguide"
START = "term_start"
END = "term_end"
ORDER_ID = "term_id"


def first_row_struct(attrs: Mapping[str, Column], start: str = START, order_id: str = ORDER_ID) -> Column:
    """Struct ordered by (start, order_id) carrying ``attrs``; its ``min`` is the first spell
    with ties on the start broken by the smallest ``order_id``."""
    fields = [F.col(start).alias("_start"), F.col(order_id).alias("_order")]
    fields += [expr.alias(name) for name, expr in attrs.items()]
    return F.struct(*fields)


def first_terms(terms: DataFrame, id_col: str = ID, start: str = START) -> DataFrame:
    """One row per entity id (compared exactly as stored) with ``first_term``, the minimum
    start over all its rows. Repeated rows change nothing."""
    return (
        terms.where(F.col(id_col).isNotNull() & F.col(start).isNotNull())
        .groupBy(id_col)
        .agg(F.min(start).alias("first_term"))
    )


def anchors_with_attributes(
    terms: DataFrame,
    attrs: Mapping[str, Column],
    id_col: str = ID,
    start: str = START,
    order_id: str = ORDER_ID,
) -> DataFrame:
    """One row per entity: ``first_term`` plus each of ``attrs`` evaluated on the entity's
    earliest row (smallest ``order_id`` on ties). Attribute values may be NULL."""
    first = F.min(first_row_struct(attrs, start, order_id)).alias("_first")
    out = terms.where(F.col(id_col).isNotNull() & F.col(start).isNotNull()).groupBy(id_col).agg(first)
    return out.select(
        id_col,
        F.col("_first._start").alias("first_term"),
        *[F.col(f"_first.{name}").alias(name) for name in attrs],
    )
