"""Retention curves of legislators over their terms of office.

Every job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. The legislator id
is compared exactly as stored: case and spaces make different legislators. Year-end
curves observe the December 31s of 1770 through 2023 (the default calendar).

Each curve has a DuckDB statement beside it (``*_SQL``) that states the same result as
a range join against a generated list of year ends, used by the tests as an independent
check of the join-free expansion.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.clean import chamber, chamber_rtrim, clean_gender, imputed_end
from cohortlens.functions.dates import calendar, century_of, year_end_years
from cohortlens.operators.anchor import anchors_with_attributes, first_terms
from cohortlens.operators.profiling import top_groups
from cohortlens.operators.skew import join_summary
from cohortlens.operators.retention import (
    cohort_cells,
    fill_periods,
    normalize,
    pivot_periods,
    retention,
    start_period_counts_by_join,
    start_period_counts_by_window,
)
from cohortlens.plans.common import legislators, terms
from cohortlens.sources.tables import publish_view

# Anchor window of the gender studies: first terms from 1917-01-01 through 1999-12-31.
GENDER_WINDOW = (dt.date(1917, 1, 1), dt.date(1999, 12, 31))



def first_year_key() -> dict:
    """Cohort key: the calendar year of the anchor."""
    return {"first_year": F.year("first_term").cast("int")}


def first_century_key() -> dict:
    """Cohort key: the century of the anchor."""
    return {"first_century": century_of("first_term")}


def first_state_key() -> dict:
    """Cohort key: the state as stored of the earliest term."""
    return {"first_state": F.col("state")}


def gender_key() -> dict:
    """Cohort key: gender as stored in the legislators table."""
    return {"gender": F.col("gender")}


def legislator_first_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest term start of every legislator id (the cohort anchor), sorted by id."""
    return first_terms(terms(spark, tables_dir)).orderBy("id_bioguide", "first_term")


def legislator_first_term_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every term row tagged with its legislator's anchor date and first-term state."""
    t = terms(spark, tables_dir)
    summary = anchors_with_attributes(t, {"first_state": F.col("state")})
    rows = t.select("term_id", "id_bioguide")
    return join_summary(rows, summary, ["id_bioguide"], F.col("term_id")).select(
        "term_id", "id_bioguide", "first_term", "first_state"
    )


def start_period_counts_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct legislators starting a term N calendar years after their first term (anchor
    aggregated and joined back)."""
    return start_period_counts_by_join(terms(spark, tables_dir)).orderBy("period")


def start_period_counts_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same start-based period counts with the anchor taken by a window per id."""
    return start_period_counts_by_window(terms(spark, tables_dir)).orderBy("period")


def basic_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start-based retention of all legislators as one cohort; published as the view
    ``Legislator_Basic_Retention``."""
    curve = retention(terms(spark, tables_dir), activity="start")
    return publish_view(curve, "Legislator_Basic_Retention")


def basic_retention_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods 0 to 4 of the start-based curve as columns year_0 .. year_4 of one row."""
    curve = retention(terms(spark, tables_dir), activity="start")
    return pivot_periods(curve, [], range(5), "year_")


def term_year_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every term expanded to the December 31s (1770-2023) it covers; a term covering none
    keeps one row with a NULL ``year_end``."""
    t = terms(spark, tables_dir)
    tagged = join_summary(t, first_terms(t), ["id_bioguide"], F.col("term_id"))
    years = F.explode_outer(year_end_years("term_start", "term_end")).alias("y")
    return tagged.select("term_id", "id_bioguide", "first_term", "term_start", "term_end", years).select(
        "term_id",
        "id_bioguide",
        "first_term",
        "term_start",
        "term_end",
        F.make_date(F.col("y"), F.lit(12), F.lit(31)).alias("year_end"),
    )


def year_end_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage-based retention of all legislators; published as ``AccurateRetention``."""
    return publish_view(retention(terms(spark, tables_dir)), "AccurateRetention")


def imputed_term_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each term with its end replaced by start plus 2 years (rep) or 6 years (sen)."""
    t = terms(spark, tables_dir)
    return join_summary(t, first_terms(t), ["id_bioguide"], F.col("term_id")).select(
        "term_id",
        "id_bioguide",
        "first_term",
        "term_start",
        "term_type",
        imputed_end("term_start", "term_type").alias("term_end"),
    )


def retention_by_first_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-end retention per first-term year; published as ``YearlyLegislatorCohort``."""
    curve = retention(terms(spark, tables_dir), anchor_keys=first_year_key(), by=["first_year"])
    return publish_view(curve, "YearlyLegislatorCohort")


def retention_by_first_century(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-end retention per century of the first term."""
    curve = retention(terms(spark, tables_dir), anchor_keys=first_century_key(), by=["first_century"])
    return publish_view(curve, "CenturyLegislatorRetention")


def retention_by_first_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-end retention per state of the first term; later terms elsewhere still count."""
    return retention(terms(spark, tables_dir), first_attrs=first_state_key(), by=["first_state"])


def top_states_by_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five states with the most term rows (terms, not people), most first."""
    t = terms(spark, tables_dir)
    top = top_groups(t, ["state"], F.count("id_bioguide"), "num_of_leg", 5)
    return top.select(F.col("num_of_leg").cast("long"), "state")


def retention_top_first_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-end retention per first state, for the three states with the most term rows."""
    t = terms(spark, tables_dir)
    top3 = top_groups(t, ["state"], F.count(F.lit(1)), "n", 3).select(F.col("state").alias("first_state"))
    return publish_view(retention(t, first_attrs=first_state_key(), by=["first_state"], only=top3), "FirstStateRetention")


def retention_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-end retention per gender as stored; ids missing from legislators drop out.
    Published as ``GenderRetention``."""
    curve = retention(
        terms(spark, tables_dir), entities=legislators(spark, tables_dir), dims=gender_key(), by=["gender"]
    )
    return publish_view(curve, "GenderRetention")


def retention_by_gender_1917_1999(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-end retention per gender for legislators first serving 1917-01-01..1999-12-31.
    Published as ``GenderRetention1917to2000``."""
    curve = retention(
        terms(spark, tables_dir),
        entities=legislators(spark, tables_dir),
        dims=gender_key(),
        by=["gender"],
        anchor_between=GENDER_WINDOW,
    )
    return publish_view(curve, "GenderRetention1917to2000")


def _gender_state_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_cells(
        terms(spark, tables_dir),
        entities=legislators(spark, tables_dir),
        dims=gender_key(),
        first_attrs=first_state_key(),
        by=["gender", "first_state"],
        anchor_between=GENDER_WINDOW,
    )


def retention_by_gender_first_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-end retention per gender and first state, 1917-1999 first terms; sparse cells
    have no row."""
    return normalize(_gender_state_cells(spark, tables_dir), ["gender", "first_state"])


def retention_by_gender_first_state_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`retention_by_gender_first_state`, with every period from 0 to the cohort's
    last present and empty cells filled by zero."""
    keys = ["gender", "first_state"]
    return normalize(fill_periods(_gender_state_cells(spark, tables_dir), keys), keys)


def retention_by_first_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-end retention per party of the first term."""
    return retention(terms(spark, tables_dir), first_attrs={"first_party": F.col("party")}, by=["first_party"])


def retention_by_first_chamber(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-end retention per chamber (rep or sen) of the first term."""
    return retention(
        terms(spark, tables_dir), first_attrs={"first_chamber": chamber("term_type")}, by=["first_chamber"]
    )


def start_retention_by_first_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start-based retention per first-term year."""
    return retention(terms(spark, tables_dir), activity="start", anchor_keys=first_year_key(), by=["first_year"])


def retention_matrix_by_first_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-end retention per first-term year as a matrix with periods 0..10 as columns."""
    curve = retention(terms(spark, tables_dir), anchor_keys=first_year_key(), by=["first_year"])
    return pivot_periods(curve, ["first_year"], range(11), "p")


def retention_with_imputed_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-end retention where a missing term end takes the chamber's nominal end."""
    end = F.coalesce(F.col("term_end"), imputed_end("term_start", "term_type"))
    return retention(terms(spark, tables_dir), end=end)


def retention_by_clean_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-end retention per normalized gender (trimmed, upper-cased, M or F else NULL)."""
    return retention(
        terms(spark, tables_dir),
        entities=legislators(spark, tables_dir),
        dims={"gender": clean_gender("gender")},
        by=["gender"],
    )


def approx_retention_by_first_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-end retention per first-term year with HyperLogLog++ distinct counts.

    The cells are exactly those of the exact curve; counts are estimates with a 1%
    relative standard deviation, which replaces the distinct shuffle by mergeable
    sketches."""
    cells = cohort_cells(terms(spark, tables_dir), anchor_keys=first_year_key(), by=["first_year"], approx_rsd=0.01)
    return normalize(cells, ["first_year"])


def cohort_retention_any_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parameterized retention job in one configuration: year-end activity, cohorts by
    normalized gender and first chamber, anchors from 1917 through 1999, with imputed ends
    for terms missing one. Any other configuration is a call to
    :func:`cohortlens.operators.retention.retention`."""
    end = F.coalesce(F.col("term_end"), imputed_end("term_start", "term_type"))
    return retention(
        terms(spark, tables_dir),
        activity="year_end",
        entities=legislators(spark, tables_dir),
        dims={"gender": clean_gender("gender")},
        first_attrs={"first_chamber": chamber_rtrim("term_type")},
        by=["gender", "first_chamber"],
        anchor_between=GENDER_WINDOW,
        end=end,
    )


def retention_by_state_of_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-end retention per state served on each December 31, so that legislators who move
    count where they serve. Arrivals from other states can lift a share above 1."""
    t = terms(spark, tables_dir)
    served = t.select("id_bioguide", "state", F.explode_outer(year_end_years("term_start", "term_end")).alias("year")).distinct()
    period = F.coalesce(F.col("year") - F.year("first_term"), F.lit(0)).cast("int").alias("period")
    cells = (
        served.join(first_terms(t), "id_bioguide")
        .groupBy("state", period)
        .agg(F.countDistinct("id_bioguide").cast("long").alias("cohort_retained"))
    )
    return normalize(cells, ["state"])


# The published curves: view name, its job and the column that names a cohort.
VIEWS = {
    "Legislator_Basic_Retention": (basic_retention, None),
    "AccurateRetention": (year_end_retention, None),
    "YearlyLegislatorCohort": (retention_by_first_year, "first_year"),
    "CenturyLegislatorRetention": (retention_by_first_century, "first_century"),
    "FirstStateRetention": (retention_top_first_states, "first_state"),
    "GenderRetention": (retention_by_gender, "gender"),
    "GenderRetention1917to2000": (retention_by_gender_1917_1999, "gender"),
}


def publish_retention_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every named view, ``CalendarTable`` included, and return the curves as one long
    table for plotting, with the cohort as text."""
    publish_view(calendar(spark), "CalendarTable")
    curves = [
        job(spark, tables_dir).select(
            F.lit(name).alias("view_name"),
            (F.col(key) if key else F.lit(None)).cast("string").alias("cohort"),
            "period",
            "cohort_size",
            "cohort_retained",
            "pct_retained",
        )
        for name, (job, key) in VIEWS.items()
    ]
    return reduce(DataFrame.unionByName, curves)


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same results, over views named like the tables.

_TERMS = "(SELECT * FROM legislators_terms WHERE id_bioguide IS NOT NULL AND term_start IS NOT NULL)"
_YEAR_ENDS = "(SELECT make_date(CAST(y AS INTEGER), 12, 31) AS d FROM range(1770, 2024) r(y))"
_FIRST = (
    "(SELECT id_bioguide, term_start AS first_term, state AS first_state, party AS first_party, "
    "CASE WHEN lower(trim(term_type)) IN ('rep', 'sen') THEN lower(trim(term_type)) END AS first_chamber, "
    "CASE WHEN lower(rtrim(term_type)) IN ('rep', 'sen') THEN lower(rtrim(term_type)) END AS first_chamber_rtrim "
    "FROM (SELECT *, row_number() OVER (PARTITION BY id_bioguide ORDER BY term_start, term_id) AS rn "
    f"FROM {_TERMS}) WHERE rn = 1)"
)


def _year_end_curve_sql(key_exprs: dict, where: str = "", join: str = "", end: str = "t.term_end") -> str:
    keys = ", ".join(key_exprs) if key_exprs else ""
    sel = "".join(f"{e} AS {k}, " for k, e in key_exprs.items())
    part = f"PARTITION BY {keys} " if keys else ""
    grp = f"{keys}, " if keys else ""
    return f"""
WITH a AS {_FIRST},
act AS (
  SELECT t.id_bioguide, ye.d FROM {_TERMS} t LEFT JOIN {_YEAR_ENDS} ye
    ON ye.d BETWEEN t.term_start AND {end}
),
cells AS (
  SELECT {sel}CAST(COALESCE(year(act.d) - year(a.first_term), 0) AS INTEGER) AS period,
         count(DISTINCT act.id_bioguide) AS cohort_retained
  FROM act JOIN a USING (id_bioguide) {join} {where}
  GROUP BY ALL
)
SELECT {grp}period,
  first_value(cohort_retained) OVER ({part}ORDER BY period) AS cohort_size,
  cohort_retained,
  CAST(cohort_retained AS DOUBLE) / first_value(cohort_retained) OVER ({part}ORDER BY period) AS pct_retained
FROM cells
"""


_GENDER_JOIN = "JOIN (SELECT DISTINCT id_bioguide, gender FROM legislators) l USING (id_bioguide)"
_WINDOW = "WHERE a.first_term BETWEEN DATE '1917-01-01' AND DATE '1999-12-31'"
_IMPUTED_END = (
    "COALESCE(t.term_end, CAST(t.term_start + to_years(CASE lower(rtrim(t.term_type)) "
    "WHEN 'rep' THEN 2 WHEN 'sen' THEN 6 END) AS DATE))"
)

YEAR_END_RETENTION_SQL = _year_end_curve_sql({})
RETENTION_BY_FIRST_YEAR_SQL = _year_end_curve_sql({"first_year": "CAST(year(a.first_term) AS INTEGER)"})
RETENTION_BY_FIRST_CENTURY_SQL = _year_end_curve_sql(
    {"first_century": "CAST((year(a.first_term) - 1) // 100 + 1 AS INTEGER)"}
)
RETENTION_BY_FIRST_STATE_SQL = _year_end_curve_sql({"first_state": "a.first_state"})
RETENTION_BY_FIRST_PARTY_SQL = _year_end_curve_sql({"first_party": "a.first_party"})
RETENTION_BY_FIRST_CHAMBER_SQL = _year_end_curve_sql({"first_chamber": "a.first_chamber"})
RETENTION_TOP_FIRST_STATES_SQL = _year_end_curve_sql(
    {"first_state": "a.first_state"},
    where=(
        "WHERE a.first_state IN (SELECT state FROM legislators_terms GROUP BY state "
        "ORDER BY count(*) DESC, state ASC NULLS FIRST LIMIT 3) "
        "OR (a.first_state IS NULL AND EXISTS (SELECT 1 FROM (SELECT state FROM legislators_terms "
        "GROUP BY state ORDER BY count(*) DESC, state ASC NULLS FIRST LIMIT 3) s WHERE s.state IS NULL))"
    ),
)
RETENTION_BY_GENDER_SQL = _year_end_curve_sql({"gender": "l.gender"}, join=_GENDER_JOIN)
RETENTION_BY_GENDER_1917_1999_SQL = _year_end_curve_sql({"gender": "l.gender"}, join=_GENDER_JOIN, where=_WINDOW)
RETENTION_BY_GENDER_FIRST_STATE_SQL = _year_end_curve_sql(
    {"gender": "l.gender", "first_state": "a.first_state"}, join=_GENDER_JOIN, where=_WINDOW
)
RETENTION_BY_CLEAN_GENDER_SQL = _year_end_curve_sql(
    {"gender": "CASE WHEN upper(trim(l.gender)) IN ('M', 'F') THEN upper(trim(l.gender)) END"},
    join=_GENDER_JOIN,
)
RETENTION_WITH_IMPUTED_ENDS_SQL = _year_end_curve_sql({}, end=_IMPUTED_END)

_START_CELLS = f"""
WITH a AS (SELECT id_bioguide, min(term_start) AS first_term FROM {_TERMS} GROUP BY 1),
cells AS (
  SELECT {{sel}}CAST(year(t.term_start) - year(a.first_term) AS INTEGER) AS period,
         count(DISTINCT t.id_bioguide) AS cohort_retained
  FROM {_TERMS} t JOIN a USING (id_bioguide) GROUP BY ALL
)
"""

START_PERIOD_COUNTS_SQL = _START_CELLS.format(sel="") + "SELECT period, cohort_retained FROM cells ORDER BY period"
BASIC_RETENTION_SQL = _START_CELLS.format(sel="") + """
SELECT period, first_value(cohort_retained) OVER (ORDER BY period) AS cohort_size, cohort_retained,
  CAST(cohort_retained AS DOUBLE) / first_value(cohort_retained) OVER (ORDER BY period) AS pct_retained
FROM cells
"""
BASIC_RETENTION_PIVOT_SQL = _START_CELLS.format(sel="") + """
, curve AS (
SELECT period, first_value(cohort_retained) OVER (ORDER BY period) AS cohort_size, cohort_retained,
  CAST(cohort_retained AS DOUBLE) / first_value(cohort_retained) OVER (ORDER BY period) AS pct_retained
FROM cells)
SELECT cohort_size,
  max(CASE WHEN period = 0 THEN pct_retained END) AS year_0,
  max(CASE WHEN period = 1 THEN pct_retained END) AS year_1,
  max(CASE WHEN period = 2 THEN pct_retained END) AS year_2,
  max(CASE WHEN period = 3 THEN pct_retained END) AS year_3,
  max(CASE WHEN period = 4 THEN pct_retained END) AS year_4
FROM curve GROUP BY cohort_size
"""
START_RETENTION_BY_FIRST_YEAR_SQL = _START_CELLS.format(sel="CAST(year(a.first_term) AS INTEGER) AS first_year, ") + """
SELECT first_year, period,
  first_value(cohort_retained) OVER (PARTITION BY first_year ORDER BY period) AS cohort_size, cohort_retained,
  CAST(cohort_retained AS DOUBLE) / first_value(cohort_retained) OVER (PARTITION BY first_year ORDER BY period)
    AS pct_retained
FROM cells
"""

RETENTION_MATRIX_BY_FIRST_YEAR_SQL = (
    "WITH curve AS (" + RETENTION_BY_FIRST_YEAR_SQL + ")\nSELECT first_year, cohort_size, "
    + ", ".join(f"max(CASE WHEN period = {p} THEN pct_retained END) AS p{p}" for p in range(11))
    + " FROM curve GROUP BY first_year, cohort_size"
)

RETENTION_BY_GENDER_FIRST_STATE_FILLED_SQL = (
    "WITH curve AS (" + RETENTION_BY_GENDER_FIRST_STATE_SQL + """),
grid AS (
  SELECT gender, first_state, CAST(p AS INTEGER) AS period
  FROM (SELECT gender, first_state, max(period) AS mx FROM curve GROUP BY ALL) c,
       LATERAL (SELECT unnest(range(0, mx + 1)) AS p)
),
filled AS (
  SELECT g.gender, g.first_state, g.period, COALESCE(c.cohort_retained, 0) AS cohort_retained
  FROM grid g LEFT JOIN curve c
    ON g.gender IS NOT DISTINCT FROM c.gender AND g.first_state IS NOT DISTINCT FROM c.first_state
   AND g.period = c.period
)
SELECT gender, first_state, period,
  first_value(cohort_retained) OVER (PARTITION BY gender, first_state ORDER BY period) AS cohort_size,
  cohort_retained,
  CAST(cohort_retained AS DOUBLE)
    / first_value(cohort_retained) OVER (PARTITION BY gender, first_state ORDER BY period) AS pct_retained
FROM filled
"""
)

LEGISLATOR_FIRST_TERMS_SQL = f"""
SELECT id_bioguide, min(term_start) AS first_term FROM {_TERMS} GROUP BY 1 ORDER BY 1, 2
"""

LEGISLATOR_FIRST_TERM_STATE_SQL = f"""
SELECT t.term_id, t.id_bioguide, a.first_term, a.first_state
FROM legislators_terms t LEFT JOIN {_FIRST} a USING (id_bioguide)
"""

TERM_YEAR_ENDS_SQL = f"""
WITH a AS (SELECT id_bioguide, min(term_start) AS first_term FROM {_TERMS} GROUP BY 1)
SELECT t.term_id, t.id_bioguide, a.first_term, t.term_start, t.term_end, ye.d AS year_end
FROM legislators_terms t
LEFT JOIN a USING (id_bioguide)
LEFT JOIN {_YEAR_ENDS} ye ON ye.d BETWEEN t.term_start AND t.term_end
"""

IMPUTED_TERM_ENDS_SQL = f"""
WITH a AS (SELECT id_bioguide, min(term_start) AS first_term FROM {_TERMS} GROUP BY 1)
SELECT t.term_id, t.id_bioguide, a.first_term, t.term_start, t.term_type,
  CAST(t.term_start + to_years(CASE lower(rtrim(t.term_type)) WHEN 'rep' THEN 2 WHEN 'sen' THEN 6 END) AS DATE)
    AS term_end
FROM legislators_terms t LEFT JOIN a USING (id_bioguide)
"""

TOP_STATES_BY_TERMS_SQL = """
SELECT count(id_bioguide) AS num_of_leg, state FROM legislators_terms
GROUP BY state ORDER BY num_of_leg DESC, state ASC NULLS FIRST LIMIT 5
"""

COHORT_RETENTION_ANY_DIMENSION_SQL = _year_end_curve_sql(
    {
        "gender": "CASE WHEN upper(trim(l.gender)) IN ('M', 'F') THEN upper(trim(l.gender)) END",
        "first_chamber": "a.first_chamber_rtrim",
    },
    join=_GENDER_JOIN,
    where=_WINDOW,
    end=_IMPUTED_END,
)

RETENTION_BY_STATE_OF_SERVICE_SQL = f"""
WITH a AS (SELECT id_bioguide, min(term_start) AS first_term FROM {_TERMS} GROUP BY 1),
cells AS (
  SELECT t.state, COALESCE(year(ye.d) - year(a.first_term), 0) AS period, count(DISTINCT t.id_bioguide) AS cohort_retained
  FROM {_TERMS} t JOIN a USING (id_bioguide)
  LEFT JOIN {_YEAR_ENDS} ye ON ye.d BETWEEN t.term_start AND t.term_end
  GROUP BY 1, 2)
SELECT state, period, first_value(cohort_retained) OVER w AS cohort_size, cohort_retained,
  cohort_retained / first_value(cohort_retained) OVER w AS pct_retained
FROM cells WINDOW w AS (PARTITION BY state ORDER BY period)
"""
