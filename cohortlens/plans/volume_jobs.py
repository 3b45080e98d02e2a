"""How eviction volumes move: lasting breaks in level, and how complete recent counts are."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.clean import upper_trim
from cohortlens.functions.dates import month_series
from cohortlens.operators.breaks import level_runs
from cohortlens.plans.common import evictions
from cohortlens.plans.eviction_jobs import (
    BOROUGHS,
    DOCKET,
    EXTRACT_FIRST_MONTH,
    EXTRACT_LAST_MONTH,
    _TIE_ORDER,
    evictions_monthly_filled,
)

# The extract ends on 2024-11-19, so October is its last complete month.
LAST_COMPLETE_MONTH = dt.date(2024, 10, 1)
# The first day on which everything in the extract is known.
LAST_AS_OF = dt.date(2024, 12, 1)


def eviction_volume_breaks(spark: SparkSession, tables_dir: str, last_month: dt.date = LAST_COMPLETE_MONTH) -> DataFrame:
    """The months in which a borough's eviction volume moved to a new lasting level, as runs of
    months with their mean number of dockets."""
    monthly = evictions_monthly_filled(spark, tables_dir, last_month=last_month)
    runs = level_runs(monthly, "borough", "month", "dockets")
    return runs.toDF("borough", "first_month", "last_month", "mean_dockets", "change")


def _known_from(loaded_at: str) -> Column:
    """The first month start after a delivery, by UTC."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(loaded_at) / F.lit(86_400_000_000)).cast("int"))
    return F.add_months(F.trunc(day, "month"), 1)


def eviction_counts_as_known(
    spark: SparkSession,
    tables_dir: str,
    first_month: dt.date = EXTRACT_FIRST_MONTH,
    last_month: dt.date = EXTRACT_LAST_MONTH,
    last_as_of: dt.date = LAST_AS_OF,
) -> DataFrame:
    """Each month's dockets per borough as they were known at every later month's start, and
    their share of the count known at the last one.

    A docket's deliveries are reduced to the latest one before each month start. That one holds
    until the next: it adds a docket to its borough and month when it becomes known and takes
    it away when it is replaced. Running sums of these changes are the counts, so the extract
    is read once for all dates."""
    rows = evictions(spark, tables_dir)
    others = [c for c in rows.columns if c not in (DOCKET, "loaded_at")]
    first_as_of = F.add_months(F.lit(first_month), 1)
    known = rows.withColumn("_from", F.greatest(_known_from("loaded_at"), first_as_of)).where(F.col("_from") <= F.lit(last_as_of))
    states = known.groupBy(DOCKET, "_from").agg(F.max(F.struct("loaded_at", *others)).alias("_row"))
    # A docket has one state per month start at most, however often it is delivered.
    until = F.lead("_from").over(Window.partitionBy(DOCKET).orderBy("_from"))
    place = [upper_trim("_row.borough").alias("borough"), F.trunc("_row.executed_date", "month").alias("month")]
    change = lambda at, n: F.struct(at.alias("as_of"), F.lit(n).alias("_n"))
    spans = states.select(*place, "_from", until.alias("_until"))
    both = F.inline(F.array(change(F.col("_from"), 1), change(F.col("_until"), -1)))
    changes = spans.select("borough", "month", both).where(F.col("as_of").isNotNull())
    changes = changes.groupBy("borough", "month", "as_of").agg(F.sum("_n").alias("_n"))
    dates = F.sequence(first_as_of, F.lit(last_as_of), F.expr("INTERVAL 1 MONTH"))
    grid = month_series(spark, first_month, last_month).select(F.explode(F.array(*map(F.lit, BOROUGHS))).alias("borough"), "month")
    grid = grid.select("borough", "month", F.explode(dates).alias("as_of")).join(changes, ["borough", "month", "as_of"], "left")
    cell = Window.partitionBy("borough", "month")
    dockets = F.coalesce(F.sum("_n").over(cell.orderBy("as_of")), F.lit(0))
    counts = grid.select("borough", "month", "as_of", dockets.alias("dockets"))
    final = F.max_by("dockets", "as_of").over(cell)
    return counts.withColumn("pct_of_final", F.try_divide("dockets", final)).where("as_of > month")


# ---------------------------------------------------------------------------------------
# DuckDB statement of the same result, over views named like the tables.

EVICTION_COUNTS_AS_KNOWN_SQL = f"""
WITH months AS (SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2017-01-01', DATE '2024-11-01', INTERVAL 1 MONTH) g(m)),
dates AS (SELECT CAST(m AS DATE) AS as_of FROM generate_series(DATE '2017-02-01', DATE '2024-12-01', INTERVAL 1 MONTH) g(m)),
boroughs AS (SELECT unnest(['BROOKLYN', 'BRONX', 'QUEENS', 'MANHATTAN', 'STATEN ISLAND']) AS borough),
known AS (
  SELECT as_of, upper(trim(borough)) AS borough, CAST(date_trunc('month', executed_date) AS DATE) AS month
  FROM evictions JOIN dates ON epoch_us(loaded_at) < epoch_us(CAST(as_of AS TIMESTAMP))
  QUALIFY row_number() OVER (PARTITION BY as_of, docket_number ORDER BY loaded_at DESC, {_TIE_ORDER}) = 1),
counts AS (SELECT borough, month, as_of, count(*) AS n FROM known GROUP BY ALL),
filled AS (
  SELECT borough, month, as_of, coalesce(n, 0) AS dockets
  FROM (SELECT * FROM boroughs, months, dates) LEFT JOIN counts USING (borough, month, as_of)),
final AS (SELECT borough, month, dockets AS last FROM filled WHERE as_of = DATE '2024-12-01')
SELECT borough, month, as_of, dockets, dockets / nullif(last, 0) AS pct_of_final
FROM filled JOIN final USING (borough, month) WHERE as_of > month
"""
