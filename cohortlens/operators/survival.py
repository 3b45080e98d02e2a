"""Survival tables with censoring, and the log-rank test between two groups.

A subject leaves observation in a period either because it departed or because the data end
there (it is *censored*): until then it was at risk, afterwards nothing is known about it. All
functions work on counts per group and period, which are combined map-side; the windows see
one row per group and period, however many subjects there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def survival_table(subjects: DataFrame, group: str, period: str, departed: Column) -> DataFrame:
    """``(group, period, at_risk, departures, censored, survival)`` for every period in which a
    subject of the group leaves. ``survival`` is the Kaplan-Meier estimate: the share of the
    group expected to stay beyond the period."""
    cells = subjects.groupBy(group, period).agg(F.count_if(departed).alias("departures"), F.count_if(~departed).alias("censored"))
    leaving = F.col("departures") + F.col("censored")
    cells = cells.withColumn("at_risk", F.sum(leaving).over(Window.partitionBy(group).orderBy(F.desc(period))))
    stayed = 1 - F.col("departures") / F.col("at_risk")
    survival = F.product(stayed).over(Window.partitionBy(group).orderBy(period))
    return cells.select(group, period, "at_risk", "departures", "censored", survival.alias("survival"))


def log_rank(table: DataFrame, group: str, period: str, one: str) -> Column:
    """The log-rank chi-square (one degree of freedom) between group ``one`` of a
    :func:`survival_table` and all others together, as a scalar; NULL where nothing can differ."""
    mine = F.when(F.col(group) == one, 1).otherwise(0)
    leaving = F.col("departures") + F.col("censored")
    totals = table.groupBy(period).agg(
        F.sum("departures").alias("_d"), F.sum(mine * F.col("departures")).alias("_d1"),
        F.sum(leaving).alias("_left"), F.sum(mine * leaving).alias("_left1"),
    )
    later = Window.orderBy(F.desc(period))
    totals = totals.select("_d", "_d1", F.sum("_left").over(later).alias("_n"), F.sum("_left1").over(later).alias("_n1"))
    share = F.col("_n1") / F.col("_n")
    variance = F.when(F.col("_n") > 1, F.col("_d") * share * (1 - share) * (F.col("_n") - F.col("_d")) / (F.col("_n") - 1)).otherwise(0.0)
    excess = F.sum(F.col("_d1") - F.col("_d") * share)
    return totals.agg(F.try_divide(excess * excess, F.sum(variance)).alias("_log_rank")).scalar()
