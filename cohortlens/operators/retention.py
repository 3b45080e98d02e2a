"""One retention engine for every cohort curve.

A curve counts, per cohort and *period* (calendar years since the entity's anchor), the
distinct entities active in that period, and divides by the count at the cohort's lowest
period. Two notions of activity are supported:

- ``"start"``: an entity is active in the years in which it starts a spell.
- ``"year_end"``: an entity is active on every December 31 its spells cover (both ends
  inclusive, clamped to the calendar's year ends). A spell covering no year end, or with
  a missing or earlier end, counts in period 0.

Plan shape (see :func:`cohort_cells`): year ends are never expanded per spell. One aggregate
per entity, combined map-side, gives its anchor and the set of year ends it covers as bits
of a few longs; the periods are read from the bits, so each entity counts once in a cell
and the cells are plain counts. Start years have no bounds that would fit a set of bits:
they are reduced to distinct ``(id, year)`` rows and joined to the anchors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import FIRST_YEAR_END, LAST_YEAR_END, year_end_bounds, year_end_years
from cohortlens.operators.anchor import END, ID, START, first_row_struct

CURVE_COLUMNS = ("period", "cohort_size", "cohort_retained", "pct_retained")


def activity_years(
    terms: DataFrame,
    activity: str = "year_end",
    end: Column | None = None,
    first_year: int = FIRST_YEAR_END,
    last_year: int = LAST_YEAR_END,
    start: str = START,
) -> Column:
    """Column of the activity year(s) of each spell: an array for ``year_end`` (exploded
    by the caller), the start year for ``start``."""
    if activity == "start":
        return F.year(F.col(start))
    if activity == "year_end":
        e = F.col(END) if end is None else end
        return year_end_years(F.col(start), e, first_year, last_year)
    raise ValueError(f"activity must be 'start' or 'year_end', not {activity!r}")


def covered_years(start: Column, end: Column, first_year: int, last_year: int) -> dict[str, Column]:
    """Aggregates that hold the year ends covered by any of an entity's spells: bit i of
    ``_years<k>`` stands for ``first_year`` + 60 k + i, and ``_none`` is true if some spell
    covers no year end."""
    covers, low, high = year_end_bounds(start, end, first_year, last_year)
    found = {"_none": F.max(~covers)}
    for k, base in enumerate(range(first_year, last_year + 1, 60)):
        a, b = F.greatest(low - base, F.lit(0)), F.least(high - base, F.lit(59))
        ones = F.call_function("shiftleft", F.lit(1).cast("long"), b - a + 1) - 1
        found[f"_years{k}"] = F.bit_or(F.when(covers & (a <= b), F.call_function("shiftleft", ones, a)).otherwise(F.lit(0).cast("long")))
    return found


def years_of(covered: Mapping[str, Column], first_year: int) -> Column:
    """The years that the columns of :func:`covered_years` hold, and NULL for ``_none``."""

    def held(k: str, base: int) -> Column:
        return F.filter(F.sequence(F.lit(base), F.lit(base + 59)), lambda y: F.getbit(F.col(k), y - base) == 1)

    years = [held(k, first_year + 60 * i) for i, k in enumerate(k for k in covered if k != "_none")]
    none = F.when(F.col("_none"), F.array(F.lit(None).cast("int"))).otherwise(F.array().cast("array<int>"))
    return F.concat(none, *years)


def cohort_cells(
    terms: DataFrame,
    *,
    activity: str = "year_end",
    anchor_keys: Mapping[str, Column] | None = None,
    first_attrs: Mapping[str, Column] | None = None,
    entities: DataFrame | None = None,
    dims: Mapping[str, Column] | None = None,
    by: Sequence[str] = (),
    anchor_between: tuple | None = None,
    only: DataFrame | None = None,
    end: Column | None = None,
    first_year: int = FIRST_YEAR_END,
    last_year: int = LAST_YEAR_END,
    approx_rsd: float | None = None,
    id_col: str = ID,
) -> DataFrame:
    """Cells ``(by..., period, cohort_retained)`` of a retention curve.

    - ``anchor_keys``: cohort keys computed from the column ``first_term``.
    - ``first_attrs``: cohort keys taken from the entity's earliest spell (ties by the
      smallest spell id), evaluated on spell rows.
    - ``entities`` / ``dims``: optional dimension, inner-joined on the id; entities with
      no dimension row drop out. ``dims`` are expressions over the dimension's columns.
    - ``anchor_between``: inclusive bounds on ``first_term``, applied after the anchor is
      taken over all history.
    - ``only``: DataFrame of allowed key combinations (columns named like the keys), kept
      with a NULL-safe semi-join.
    - ``approx_rsd``: when set, distinct counts are HyperLogLog++ estimates.
    """
    anchor_keys = dict(anchor_keys or {})
    first_attrs = dict(first_attrs or {})
    dims = dict(dims or {})
    unknown = [k for k in by if k not in anchor_keys and k not in first_attrs and k not in dims]
    if unknown:
        raise ValueError(f"cohort keys {unknown} are not defined by anchor_keys, first_attrs or dims")

    base = terms.where(F.col(id_col).isNotNull() & F.col(START).isNotNull())
    covered: dict[str, Column] = {}
    if activity == "year_end":
        covered = covered_years(F.col(START), F.col(END) if end is None else end, first_year, last_year)
    else:
        years = base.select(id_col, activity_years(base, activity).alias("year")).distinct()
    first = F.min(first_row_struct(first_attrs)) if first_attrs else F.min(START)
    anchors = base.groupBy(id_col).agg(first.alias("_first"), *[c.alias(k) for k, c in covered.items()]).select(
        id_col,
        F.col("_first._start" if first_attrs else "_first").alias("first_term"),
        *[F.col(f"_first.{k}").alias(k) for k in first_attrs],
        *covered,
    )
    if anchor_between is not None:
        lo, hi = anchor_between
        anchors = anchors.where(F.col("first_term").between(F.lit(lo), F.lit(hi)))
    if anchor_keys:
        anchors = anchors.select("*", *[expr.alias(k) for k, expr in anchor_keys.items()])
    if entities is not None:
        dim = entities.select(F.col(id_col), *[expr.alias(k) for k, expr in dims.items()]).distinct()
        anchors = anchors.join(dim, on=id_col, how="inner")
    keys = list(by)
    anchors = anchors.select(id_col, "first_term", *keys, *covered)
    if set(dims) - set(keys):  # a dimension left out of the keys may have repeated them
        anchors = anchors.distinct()
    if only is not None:
        cond = [anchors[k].eqNullSafe(only[k]) for k in keys if k in only.columns]
        # No broadcast hint: ``only`` comes from the caller and has no size bound; Catalyst
        # broadcasts it by its measured size when it is small, as a top-k is.
        anchors = anchors.join(only.select(*[k for k in keys if k in only.columns]), cond, "left_semi")

    if covered:
        periods = F.transform(years_of(covered, first_year), lambda y: F.coalesce(y - F.year("first_term"), F.lit(0)))
        active = anchors.select(id_col, *keys, F.explode(F.array_distinct(periods)).alias("period"))
    else:
        period = (F.col("year") - F.year("first_term")).cast("int").alias("period")
        active = years.join(anchors, on=id_col, how="inner").select(id_col, *keys, period)
    # An entity has one row per cell.
    counter = F.approx_count_distinct(id_col, approx_rsd) if approx_rsd is not None else F.count(F.lit(1))
    return active.groupBy(*keys, "period").agg(counter.cast("long").alias("cohort_retained"))


def normalize(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``cohort_size`` (the count at the cohort's lowest period) and ``pct_retained``
    (the unrounded fraction) to cells ``(keys..., period, cohort_retained)``.

    The window runs over the cells only, one row per cohort and period, never over
    spells."""
    w = Window.partitionBy(*keys).orderBy("period")
    size = F.first("cohort_retained").over(w)
    return cells.select(
        *keys,
        F.col("period").cast("int").alias("period"),
        size.cast("long").alias("cohort_size"),
        F.col("cohort_retained").cast("long").alias("cohort_retained"),
        (F.col("cohort_retained").cast("double") / size.cast("double")).alias("pct_retained"),
    )


def retention(terms: DataFrame, *, by: Sequence[str] = (), **kwargs) -> DataFrame:
    """A full curve ``(by..., period, cohort_size, cohort_retained, pct_retained)``; see
    :func:`cohort_cells` for the parameters."""
    return normalize(cohort_cells(terms, by=by, **kwargs), by)


def fill_periods(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Complete cells so every cohort has one row for each period from 0 to its largest
    period, with ``cohort_retained`` 0 where there was no row."""
    present = cells.select(*[F.col(k).alias(f"_c_{k}") for k in keys], F.col("period").alias("_c_period"), "cohort_retained")
    span = cells.groupBy(*keys).agg(F.max("period").alias("_max"))
    grid = span.select(*keys, F.explode(F.sequence(F.lit(0), F.col("_max"))).alias("period"))
    cond = [F.col(k).eqNullSafe(F.col(f"_c_{k}")) for k in keys] + [F.col("period") == F.col("_c_period")]
    return grid.join(present, cond, "left").select(
        *keys,
        F.col("period").cast("int").alias("period"),
        F.coalesce(F.col("cohort_retained"), F.lit(0)).cast("long").alias("cohort_retained"),
    )


def pivot_periods(curve: DataFrame, keys: Sequence[str], periods: Sequence[int], prefix: str) -> DataFrame:
    """Lay ``pct_retained`` of ``periods`` out as columns ``<prefix><n>``, one row per
    ``(keys..., cohort_size)``; a period with no row gives NULL."""
    wide = curve.groupBy(*keys, "cohort_size").pivot("period", list(periods)).agg(F.max("pct_retained"))
    return wide.select(
        *keys,
        F.col("cohort_size").cast("long").alias("cohort_size"),
        *[F.col(str(p)).cast("double").alias(f"{prefix}{p}") for p in periods],
    )


def start_period_counts_by_join(terms: DataFrame, id_col: str = ID, start: str = START) -> DataFrame:
    """Distinct entities starting a spell N calendar years after their anchor, with the
    anchor aggregated and joined back to the (id, start year) rows."""
    starts = (
        terms.where(F.col(id_col).isNotNull() & F.col(start).isNotNull())
        .groupBy(id_col, F.year(start).alias("year"))
        .agg(F.min(start).alias("_min"))
    )
    anchors = starts.groupBy(id_col).agg(F.min("_min").alias("first_term"))
    period = (F.col("year") - F.year("first_term")).cast("int").alias("period")
    return (
        starts.join(anchors, id_col)
        .groupBy(period)
        .agg(F.countDistinct(id_col).cast("long").alias("cohort_retained"))
    )


def start_period_counts_by_window(terms: DataFrame, id_col: str = ID, start: str = START) -> DataFrame:
    """The same counts with the anchor year taken by a window over each entity's rows.

    The window runs after reducing spells to distinct (id, start year) rows, which bounds
    a partition by the number of calendar years instead of the entity's spell count."""
    starts = (
        terms.where(F.col(id_col).isNotNull() & F.col(start).isNotNull())
        .select(id_col, F.year(start).alias("year"))
        .distinct()
    )
    first_year = F.min("year").over(Window.partitionBy(id_col))
    return (
        starts.select(id_col, (F.col("year") - first_year).cast("int").alias("period"))
        .groupBy("period")
        .agg(F.countDistinct(id_col).cast("long").alias("cohort_retained"))
    )
