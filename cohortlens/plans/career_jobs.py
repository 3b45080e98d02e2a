"""Careers in office: how long they last, which paths they take and how many go on from year to year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.clean import chamber, clean_gender, upper_trim
from cohortlens.functions.dates import FIRST_YEAR_END, LAST_YEAR_END, year_end_years
from cohortlens.operators.graph import checkpointed
from cohortlens.operators.intervals import previous_row, running
from cohortlens.operators.sequences import frequent_paths
from cohortlens.operators.summaries import add_members, overlaps
from cohortlens.operators.survival import log_rank, survival_table
from cohortlens.plans.common import legislators, terms
from cohortlens.plans.table_jobs import LATEST_PLAUSIBLE_END
from cohortlens.sources.tables import table_root

ID = "id_bioguide"


def service_survival_by_gender(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = dt.date(1917, 1, 1),
    last: dt.date = dt.date(1999, 12, 31),
    observed_until: dt.date = dt.date(2023, 12, 31),
) -> DataFrame:
    """How long women and men who first served from ``first`` through ``last`` stay in office.
    Those whose latest term ends after ``observed_until`` still serve: they count as at risk up
    to that year and as unknown afterwards, not as departed."""
    real_end = (F.col("term_end") >= F.col("term_start")) & (F.col("term_end") <= F.lit(LATEST_PLAUSIBLE_END))
    served = terms(spark, tables_dir).groupBy(ID).agg(
        F.min("term_start").alias("first_term"), F.max(F.when(real_end, F.col("term_end"))).alias("last_end")
    )
    served = served.where(F.col("first_term").between(F.lit(first), F.lit(last)) & F.col("last_end").isNotNull())
    people = legislators(spark, tables_dir).select(ID, clean_gender("gender").alias("gender")).where("gender is not null").distinct()
    end = F.least(F.year("last_end"), F.lit(observed_until.year))
    subjects = served.join(people, ID).withColumn("period", (end - F.year("first_term")).cast("int"))
    table = survival_table(subjects, "gender", "period", F.col("last_end") <= F.lit(observed_until))
    return table.withColumn("log_rank", log_rank(table, "gender", "period", "F"))


def career_stages(terms: DataFrame) -> DataFrame:
    """``(id_bioguide, place, stage)``: every legislator's offices with state and party, such as
    ``sen CA Harbor``, in the order served and numbered from 1. Equal neighbours are one stage;
    terms without an office, state or party are left out."""
    stage = F.concat(chamber("term_type"), F.lit(" "), upper_trim("state"), F.lit(" "), F.trim("party"))
    rows = terms.dropDuplicates(["term_id"]).select(ID, "term_id", "term_start", F.year("term_start").alias("year"), stage.alias("stage"))
    rows = previous_row(rows.where("stage is not null"), [ID], "year", ["term_start", "term_id"], ["stage"])
    # The places are numbered from two passes over the changes.
    changes = checkpointed(rows.where("prev_stage is null or prev_stage != stage").drop("prev_stage", "prev_exists"))
    order = [F.col("term_start"), F.col("term_id")]
    return running(changes, [ID], "year", order, F.lit(1), out="place").select(ID, "place", "stage")


def usual_career_paths(spark: SparkSession, tables_dir: str, per_10000: int = 5) -> DataFrame:
    """The sequences of offices, states and parties that at least two careers and at least
    ``per_10000`` in 10,000 pass through in the same order, with or without others between."""
    stages = checkpointed(career_stages(terms(spark, tables_dir)))
    careers = stages.select(ID).distinct().count()
    paths = frequent_paths(stages, ID, "place", "stage", max(2, -(-per_10000 * careers // 10_000)))
    share = (F.col("entities") / F.lit(careers)).alias("pct_legislators")
    return paths.select(F.array_join("path", " > ").alias("path"), F.col("entities").alias("legislators"), share)


def yearly_carryover(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """About how many of the legislators serving at a year's end serve at a later one's. The
    terms are added to the summaries stored under ``root`` (by default a place of the
    extract's own), and everything is computed from these; terms added earlier aren't read."""
    served = terms(spark, tables_dir).select(ID, F.explode(year_end_years("term_start", "term_end")).alias("base_year"))
    root = root or table_root(spark, tables_dir, "legislators_terms", "yearly_service")
    both = overlaps(add_members(served, "base_year", ID, root), "base_year", LAST_YEAR_END - FIRST_YEAR_END + 1)
    return both.select(
        "base_year", F.col("later").alias("later_year"), F.col("members").alias("serving"), F.col("shared").alias("carried_over"),
        (F.col("shared") / F.col("members")).alias("pct_carried_over"),
    )


# ---------------------------------------------------------------------------------------
# DuckDB statement of the same result, over views named like the tables.

SERVICE_SURVIVAL_BY_GENDER_SQL = """
WITH served AS (
  SELECT id_bioguide, min(term_start) AS a,
    max(term_end) FILTER (WHERE term_start <= term_end AND term_end <= DATE '2100-12-31') AS e
  FROM legislators_terms GROUP BY 1),
people AS (SELECT DISTINCT id_bioguide, upper(trim(gender)) AS gender FROM legislators WHERE upper(trim(gender)) IN ('M', 'F')),
s AS (
  SELECT gender, e <= DATE '2023-12-31' AS departed, CAST(least(year(e), 2023) - year(a) AS INTEGER) AS period
  FROM served JOIN people USING (id_bioguide)
  WHERE a BETWEEN DATE '1917-01-01' AND DATE '1999-12-31' AND e IS NOT NULL),
t AS (
  SELECT gender, period, (SELECT count(*) FROM s o WHERE o.gender = s.gender AND o.period >= s.period) AS at_risk,
    count(*) FILTER (WHERE departed) AS departures, count(*) FILTER (WHERE NOT departed) AS censored
  FROM s GROUP BY gender, period),
p AS (
  SELECT period, count(*) FILTER (WHERE departed) AS d, count(*) FILTER (WHERE departed AND gender = 'M') AS dm,
    (SELECT count(*) FROM s o WHERE o.period >= s.period) AS n,
    (SELECT count(*) FROM s o WHERE o.period >= s.period AND o.gender = 'M') AS m
  FROM s GROUP BY period),
l AS (SELECT pow(sum(dm - d * m / n), 2) / nullif(sum(CASE WHEN n > 1 THEN d * (m / n) * (1 - m / n) * (n - d) / (n - 1) ELSE 0 END), 0) AS log_rank FROM p)
SELECT gender, period, at_risk, departures, censored,
  (SELECT CASE WHEN min(1 - o.departures / o.at_risk) = 0 THEN 0 ELSE exp(sum(ln(nullif(1 - o.departures / o.at_risk, 0)))) END
   FROM t o WHERE o.gender = t.gender AND o.period <= t.period) AS survival, log_rank
FROM t, l
"""
