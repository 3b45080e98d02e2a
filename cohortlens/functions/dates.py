"""Calendar arithmetic as Spark column expressions, plus generated date dimensions.

The cohort jobs count *calendar-year boundaries*, not elapsed years: 1999-12-31 to
2000-01-01 is one period. Spark's ``datediff(YEAR, ...)`` would give 0 there, so periods
are always ``year(b) - year(a)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default bounds of the daily calendar: it starts on 1770-01-01 and its length is
# measured from 1770-12-31, so its last day is 2024-01-02. Year ends after 2023 are
# therefore never observed unless a caller widens the bounds.
CALENDAR_START = dt.date(1770, 1, 1)
CALENDAR_END = dt.date(2024, 1, 2)
FIRST_YEAR_END = 1770
LAST_YEAR_END = 2023


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_diff(start: Column | str, end: Column | str) -> Column:
    """Calendar-year boundaries crossed from ``start`` to ``end``, as INT."""
    return (F.year(col_(end)) - F.year(col_(start))).cast("int")


def add_years(d: Column | str, years: Column | int) -> Column:
    """``d`` plus whole years, keeping month and day; February 29 becomes February 28."""
    n = years if isinstance(years, Column) else F.lit(years)
    return F.add_months(col_(d), n * 12)


def century_of_year(y: Column) -> Column:
    """``(y - 1) div 100 + 1`` as INT."""
    return (F.floor((y - 1) / F.lit(100)) + 1).cast("int")


def century_of(d: Column | str) -> Column:
    """Century of the year of date ``d``; 2000 is 20 and 2001 is 21."""
    return century_of_year(F.year(col_(d)))


def decade_of(d: Column | str) -> Column:
    """``year div 10 * 10`` as INT."""
    return (F.floor(F.year(col_(d)) / F.lit(10)) * 10).cast("int")


def last_covered_year_end(end: Column | str) -> Column:
    """Year of the last December 31 on or before ``end``: the year itself only when ``end``
    falls on December 31. Written without adding a day, so 9999-12-31 cannot overflow."""
    e = col_(end)
    return F.when((F.month(e) == 12) & (F.dayofmonth(e) == 31), F.year(e)).otherwise(F.year(e) - 1)


def year_end_bounds(start: Column | str, end: Column | str, first_year: int, last_year: int) -> tuple[Column, Column, Column]:
    """Whether ``[start, end]`` covers a year end of ``[first_year, last_year]``, and the years
    of the first and the last one covered."""
    s, e = col_(start), col_(end)
    lo = F.greatest(F.year(s), F.lit(first_year))
    hi = F.least(last_covered_year_end(e), F.lit(last_year))
    return s.isNotNull() & e.isNotNull() & (lo <= hi), lo, hi


def year_end_years(
    start: Column | str,
    end: Column | str,
    first_year: int = FIRST_YEAR_END,
    last_year: int = LAST_YEAR_END,
) -> Column:
    """Array of the years whose December 31 lies in ``[start, end]``, clamped to
    ``[first_year, last_year]``; NULL when a date is missing or no year end is covered.

    Used with ``explode_outer`` this replaces a range join against a calendar: the cost is
    proportional to the output and needs no shuffle or nested-loop join.
    """
    covers, lo, hi = year_end_bounds(start, end, first_year, last_year)
    return F.when(covers, F.sequence(lo, hi))


def month_starts(
    start: Column | str,
    end: Column | str,
    lo: dt.date = CALENDAR_START,
    hi: dt.date = CALENDAR_END,
) -> Column:
    """Array of the first days of months lying in ``[start, end]`` and in ``[lo, hi]``;
    NULL when none."""
    s = F.greatest(col_(start), F.lit(lo))
    e = F.least(col_(end), F.lit(hi))
    first = F.when(F.dayofmonth(s) == 1, s).otherwise(F.add_months(F.trunc(s, "month"), 1))
    return F.when(
        col_(start).isNotNull() & col_(end).isNotNull() & (first <= e),
        F.sequence(first, e, F.expr("INTERVAL 1 MONTH")),
    )


def whole_years_between(birth: Column | str, on: Column | str) -> Column:
    """Whole years completed from ``birth`` to ``on``. A February 29 birthday is reached on
    March 1 in non-leap years."""
    b, d = col_(birth), col_(on)
    not_yet = (F.month(d) < F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return (F.year(d) - F.year(b) - F.when(not_yet, 1).otherwise(0)).cast("int")


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Daily date dimension over ``[start, end]``: calendar_date, day_of_month, year, month,
    month_name (full English name)."""
    days = (end - start).days
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(0, days + 1).select(
        d.alias("calendar_date"),
        F.dayofmonth(d).alias("day_of_month"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
    )


def year_ends(spark: SparkSession, first_year: int = FIRST_YEAR_END, last_year: int = LAST_YEAR_END) -> DataFrame:
    """Every December 31 from ``first_year`` to ``last_year``, one row each (``year_end``)."""
    return spark.range(first_year, last_year + 1).select(
        F.make_date(F.col("id").cast("int"), F.lit(12), F.lit(31)).alias("year_end")
    )


def month_series(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """First day of every month from ``first``'s month through ``last``'s month (``month``)."""
    n = (last.year - first.year) * 12 + (last.month - first.month)
    base = dt.date(first.year, first.month, 1)
    return spark.range(0, n + 1).select(F.add_months(F.lit(base), F.col("id").cast("int")).alias("month"))
