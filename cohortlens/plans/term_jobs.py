"""Term-history reports on legislators: tenure, activity by date, switches, overlaps, spells.

Every job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. Ids are compared
exactly as stored. Ordered per-legislator steps use the bucketed scans of
:mod:`cohortlens.operators.intervals`, so a legislator holding a large share of all terms
is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.clean import chamber, upper_trim
from cohortlens.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    calendar,
    century_of,
    decade_of,
    whole_years_between,
    year_end_years,
)
from cohortlens.operators.anchor import anchors_with_attributes, first_terms
from cohortlens.operators.intervals import merge_intervals, overlap_summary, previous_row
from cohortlens.operators.profiling import top_groups
from cohortlens.operators.skew import join_summary
from cohortlens.plans.common import legislators, terms

ID = "id_bioguide"
# Term ends after this date are treated as placeholders by the length statistics.
LATEST_PLAUSIBLE_END = dt.date(2100, 12, 31)


def distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms with exact repeated deliveries removed; repeated term_ids are exact copies."""
    return terms(spark, tables_dir).dropDuplicates(["term_id"])


def valid_intervals(df: DataFrame) -> DataFrame:
    """Terms with a non-null end on or after the start."""
    return df.where(F.col("term_end").isNotNull() & (F.col("term_end") >= F.col("term_start")))


def term_length_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every term with ``days`` = term_end - term_start (negative if reversed, NULL if no end)."""
    t = terms(spark, tables_dir)
    return t.select("term_id", ID, "term_start", "term_end", F.datediff("term_end", "term_start").cast("int").alias("days"))


def legislator_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per legislator: distinct terms, first start, last non-null end and the distinct
    December 31s (1770-2023) covered by any of its terms."""
    t = terms(spark, tables_dir).where(F.col(ID).isNotNull())
    summary = t.groupBy(ID).agg(
        F.countDistinct("term_id").cast("long").alias("terms"),
        F.min("term_start").alias("first_term"),
        F.max("term_end").alias("last_end"),
    )
    served = (
        t.select(ID, F.explode(year_end_years("term_start", "term_end")).alias("y"))
        .groupBy(ID)
        .agg(F.countDistinct("y").cast("long").alias("year_ends_served"))
    )
    return summary.join(served, ID, "left").select(
        ID, "terms", "first_term", "last_end", F.coalesce("year_ends_served", F.lit(0)).cast("long").alias("year_ends_served")
    )


def active_legislators_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct legislators serving on each December 31 of 1770-2023, per chamber (trimmed,
    lower-cased; other values are a NULL chamber). Terms without an end serve nowhere."""
    t = terms(spark, tables_dir)
    active = t.select(ID, chamber("term_type").alias("chamber"), F.explode(year_end_years("term_start", "term_end")).alias("y"))
    return active.groupBy(F.make_date("y", F.lit(12), F.lit(31)).alias("year_end"), "chamber").agg(
        F.countDistinct(ID).cast("long").alias("legislators")
    )


def _month_coverage(df: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """+1 at the first month start inside ``[term_start, term_end] ∩ [lo, hi]`` and -1 at
    the month start after the last one; rows covering no month start give nothing."""
    s = F.greatest(F.col("term_start"), F.lit(lo))
    e = F.least(F.col("term_end"), F.lit(hi))
    first = F.when(F.dayofmonth(s) == 1, s).otherwise(F.add_months(F.trunc(s, "month"), 1))
    last = F.trunc(e, "month")
    ok = F.col("term_end").isNotNull() & (first <= last) & (first <= e)
    steps = F.array(
        F.struct(first.alias("calendar_date"), F.lit(1).alias("_step")),
        F.struct(F.add_months(last, 1).alias("calendar_date"), F.lit(-1).alias("_step")),
    )
    return df.where(ok).select(F.inline(steps)).groupBy("calendar_date").agg(F.sum("_step").alias("_delta"))


def monthly_active_legislators(
    spark: SparkSession, tables_dir: str, lo: dt.date = CALENDAR_START, hi: dt.date = CALENDAR_END
) -> DataFrame:
    """Distinct legislators and distinct terms serving on the first day of every month of
    the daily calendar ``[lo, hi]``; dates with nobody serving have no row.

    Instead of joining every term to every calendar day it covers, each term adds +1 at
    its first covered month start and -1 after its last. A running sum over the calendar's
    month starts gives the number of terms serving. Legislators are counted the same way
    over their merged spells of service, which never overlap within one legislator, so
    the spells covering a date are exactly the distinct legislators serving on it."""
    t = distinct_terms(spark, tables_dir).where(F.col(ID).isNotNull())
    spells = _service_spells(t).select("term_start", "term_end")
    term_delta = _month_coverage(t, lo, hi).withColumnRenamed("_delta", "_terms")
    spell_delta = _month_coverage(spells, lo, hi).withColumnRenamed("_delta", "_people")
    days = calendar(spark, lo, hi).where(F.col("day_of_month") == 1).select("calendar_date")
    grid = days.join(term_delta, "calendar_date", "left").join(spell_delta, "calendar_date", "left")
    w = Window.orderBy("calendar_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = grid.select(
        "calendar_date",
        F.sum(F.coalesce("_people", F.lit(0))).over(w).cast("long").alias("legislators"),
        F.sum(F.coalesce("_terms", F.lit(0))).over(w).cast("long").alias("terms"),
    )
    return counts.where(F.col("terms") > 0)


def _service_spells(t: DataFrame) -> DataFrame:
    """Merged spells ``(id_bioguide, spell_number, term_start, term_end, terms)`` of
    distinct, valid terms; terms join when one starts at most a day after another ends."""
    v = valid_intervals(t).select(ID, "term_start", "term_end")
    return merge_intervals(v, [ID], "term_start", "term_end").withColumnRenamed("intervals", "terms")


def service_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each legislator's overlapping or back-to-back terms merged into continuous spells,
    numbered from 1 by start."""
    spells = _service_spells(distinct_terms(spark, tables_dir).where(F.col(ID).isNotNull()))
    return spells.select(
        ID,
        "spell_number",
        F.col("term_start").alias("spell_start"),
        F.col("term_end").alias("spell_end"),
        "terms",
    )


def overlapping_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legislators whose own terms overlap: the number of overlapping unordered pairs and
    the most terms held on one day, without enumerating pairs."""
    v = valid_intervals(distinct_terms(spark, tables_dir).where(F.col(ID).isNotNull()))
    summary = overlap_summary(v, [ID], "term_start", "term_end", "term_id")
    return summary.where(F.col("overlapping_pairs") > 0)


def state_switchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legislators with terms in at least two states (trimmed, upper-cased; NULL ignored),
    with the state of their earliest term that has one."""
    t = terms(spark, tables_dir).where(F.col(ID).isNotNull())
    st = upper_trim("state")
    first = F.min(F.when(st.isNotNull(), F.struct(F.col("term_start"), F.col("term_id"), st.alias("s"))))
    out = t.groupBy(ID).agg(F.countDistinct(st).cast("long").alias("states"), first.alias("_first"))
    return out.where(F.col("states") >= 2).select(ID, "states", F.col("_first.s").alias("first_state"))


def party_switch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between two non-null, different parties on consecutive terms (by start, then
    term_id), counted as switches and as distinct legislators per (from, to) pair."""
    t = distinct_terms(spark, tables_dir).where(F.col(ID).isNotNull()).select(ID, "term_id", "term_start", "party")
    t = t.withColumn("_bucket", F.year("term_start"))
    paired = previous_row(t, [ID], "_bucket", ["term_start", "term_id"], ["party"])
    moves = paired.where(
        F.col("prev_party").isNotNull() & F.col("party").isNotNull() & (F.col("prev_party") != F.col("party"))
    )
    return moves.groupBy(F.col("prev_party").alias("from_party"), F.col("party").alias("to_party")).agg(
        F.count(F.lit(1)).cast("long").alias("switches"), F.countDistinct(ID).cast("long").alias("legislators")
    )


def terms_by_state_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct terms and legislators starting per state (as stored) and decade."""
    t = terms(spark, tables_dir)
    return t.groupBy("state", decade_of("term_start").alias("decade")).agg(
        F.countDistinct("term_id").cast("long").alias("terms"), F.countDistinct(ID).cast("long").alias("legislators")
    )


def top_parties_by_legislators(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` non-null parties with the most distinct legislators, with their terms."""
    t = terms(spark, tables_dir).where(F.col("party").isNotNull())
    per_party = t.groupBy("party").agg(
        F.countDistinct(ID).cast("long").alias("legislators"), F.countDistinct("term_id").cast("long").alias("terms")
    )
    order = [F.col("legislators").desc(), F.col("party").asc()]
    top = per_party.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("top_rank"), "party", "legislators", "terms")


def survivorship_by_first_century(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each first-century cohort whose last term starts at least N calendar years
    after the first; one row per period from 0 to the cohort's longest survival."""
    t = terms(spark, tables_dir).where(F.col(ID).isNotNull() & F.col("term_start").isNotNull())
    span = t.groupBy(ID).agg(F.min("term_start").alias("first_term"), F.max("term_start").alias("last_start"))
    per_length = span.groupBy(
        century_of("first_term").alias("first_century"),
        (F.year("last_start") - F.year("first_term")).cast("int").alias("_survived"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    reached = per_length.select("first_century", "_n", F.explode(F.sequence(F.lit(0), F.col("_survived"))).alias("period"))
    cells = reached.groupBy("first_century", "period").agg(F.sum("_n").cast("long").alias("cohort_retained"))
    size = F.max("cohort_retained").over(Window.partitionBy("first_century"))
    return cells.select(
        "first_century",
        F.col("period").cast("int").alias("period"),
        size.cast("long").alias("cohort_size"),
        "cohort_retained",
        (F.col("cohort_retained") / size).cast("double").alias("pct_retained"),
    )


def returnship_rep_to_sen(spark: SparkSession, tables_dir: str, within_years: int = 10) -> DataFrame:
    """Per first century, legislators whose first term is in the House, how many later
    start a Senate term, and how many do so within ``within_years`` calendar years."""
    t = terms(spark, tables_dir).where(F.col(ID).isNotNull() & F.col("term_start").isNotNull())
    firsts = anchors_with_attributes(t, {"first_chamber": chamber("term_type")}).where(F.col("first_chamber") == "rep")
    senate = t.where(chamber("term_type") == "sen").select(ID, "term_start").distinct()
    later = (
        join_summary(senate, firsts.select(ID, "first_term"), [ID], F.col("term_start"), how="inner")
        .where(F.col("term_start") > F.col("first_term"))
        .groupBy(ID)
        .agg(F.min("term_start").alias("_first_sen"))
    )
    cohort = firsts.join(later, ID, "left")
    soon = F.col("_first_sen").isNotNull() & ((F.year("_first_sen") - F.year("first_term")) <= within_years)
    out = cohort.groupBy(century_of("first_term").alias("first_century")).agg(
        F.count(F.lit(1)).cast("long").alias("cohort_size"),
        F.count("_first_sen").cast("long").alias("became_sen"),
        F.count(F.when(soon, True)).cast("long").alias("became_sen_10y"),
    )
    return out.withColumn("pct", (F.col("became_sen") / F.col("cohort_size")).cast("double"))


def age_at_first_term_by_century(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, minimum, maximum and mean age in whole years at the first term, per first
    century, for legislators with a filed birthday."""
    anchors = first_terms(terms(spark, tables_dir))
    people = legislators(spark, tables_dir).select(ID, "birthday").where(F.col("birthday").isNotNull()).distinct()
    ages = anchors.join(people, ID, "inner").select(
        ID, century_of("first_term").alias("first_century"), whole_years_between("birthday", "first_term").alias("age")
    )
    return ages.groupBy("first_century").agg(
        F.countDistinct(ID).cast("long").alias("legislators"),
        F.min("age").cast("int").alias("min_age"),
        F.max("age").cast("int").alias("max_age"),
        F.avg("age").cast("double").alias("avg_age"),
    )


def approx_term_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per chamber: exact term count and approximate 25th, 50th, 75th and 90th percentiles
    of term length in days (Greenwald-Khanna summaries, rank error 1/``accuracy``)."""
    t = valid_intervals(distinct_terms(spark, tables_dir)).where(F.col("term_end") <= F.lit(LATEST_PLAUSIBLE_END))
    t = t.select(chamber("term_type").alias("chamber"), F.datediff("term_end", "term_start").alias("days"))
    q = F.percentile_approx("days", [0.25, 0.5, 0.75, 0.9], accuracy)
    out = t.where(F.col("chamber").isNotNull()).groupBy("chamber").agg(F.count(F.lit(1)).cast("long").alias("terms"), q.alias("_q"))
    return out.select(
        "chamber", "terms", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])]
    )


def approx_top_states(spark: SparkSession, tables_dir: str, share: float = 0.05) -> DataFrame:
    """States holding more than ``share`` of all term rows (NULL state excluded from the
    groups, counted in the total), in one pass over the terms.

    Per-state counts are combined map-side, so the pass keeps one counter per state per
    partition and the reported counts are exact, which is within any error bound."""
    t = terms(spark, tables_dir)
    per_state = t.groupBy("state").agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    ranked = per_state.select("state", "_n", total.alias("_total"))
    return ranked.where(F.col("state").isNotNull() & (F.col("_n") > F.col("_total") * share)).select(
        "state", F.col("_n").cast("long").alias("approx_terms")
    )


def top_states(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` states (as stored, NULL a group) with the most term rows."""
    return top_groups(terms(spark, tables_dir), ["state"], F.count(ID), "num_of_leg", k)


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same results, over views named like the tables. Coverage of
# dates is written as range joins against generated dates, independently of the sweeps.

_YEAR_ENDS = "(SELECT make_date(CAST(y AS INTEGER), 12, 31) AS d FROM range(1770, 2024) r(y))"
_DISTINCT_TERMS = "(SELECT DISTINCT * FROM legislators_terms)"
_CHAMBER = "CASE WHEN lower(trim(term_type)) IN ('rep', 'sen') THEN lower(trim(term_type)) END"

TERM_LENGTH_DAYS_SQL = """
SELECT term_id, id_bioguide, term_start, term_end, CAST(term_end - term_start AS INTEGER) AS days
FROM legislators_terms
"""
LEGISLATOR_TENURE_SQL = f"""
WITH s AS (
  SELECT id_bioguide, count(DISTINCT term_id) AS terms, min(term_start) AS first_term, max(term_end) AS last_end
  FROM legislators_terms GROUP BY 1
),
y AS (
  SELECT t.id_bioguide, count(DISTINCT ye.d) AS year_ends_served
  FROM legislators_terms t JOIN {_YEAR_ENDS} ye ON ye.d BETWEEN t.term_start AND t.term_end GROUP BY 1
)
SELECT s.id_bioguide, s.terms, s.first_term, s.last_end, COALESCE(y.year_ends_served, 0) AS year_ends_served
FROM s LEFT JOIN y USING (id_bioguide)
"""
ACTIVE_LEGISLATORS_BY_YEAR_SQL = f"""
SELECT ye.d AS year_end, {_CHAMBER} AS chamber, count(DISTINCT t.id_bioguide) AS legislators
FROM legislators_terms t JOIN {_YEAR_ENDS} ye ON ye.d BETWEEN t.term_start AND t.term_end
GROUP BY 1, 2
"""
MONTHLY_ACTIVE_LEGISLATORS_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS calendar_date
  FROM generate_series(DATE '1770-01-01', DATE '2024-01-02', INTERVAL 1 DAY) g(d) WHERE day(d) = 1
)
SELECT c.calendar_date, count(DISTINCT t.id_bioguide) AS legislators, count(DISTINCT t.term_id) AS terms
FROM days c JOIN legislators_terms t ON c.calendar_date BETWEEN t.term_start AND t.term_end
GROUP BY 1
"""
SERVICE_SPELLS_SQL = f"""
WITH v AS (
  SELECT DISTINCT id_bioguide, term_id, term_start, term_end FROM legislators_terms
  WHERE term_end IS NOT NULL AND term_end >= term_start
),
s AS (
  SELECT *, max(term_end) OVER (PARTITION BY id_bioguide ORDER BY term_start, term_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM v
),
n AS (
  SELECT *, sum(CASE WHEN seen IS NULL OR term_start > seen + 1 THEN 1 ELSE 0 END)
    OVER (PARTITION BY id_bioguide ORDER BY term_start, term_id ROWS UNBOUNDED PRECEDING) AS spell_number
  FROM s
)
SELECT id_bioguide, CAST(spell_number AS INTEGER) AS spell_number, min(term_start) AS spell_start,
  max(term_end) AS spell_end, count(DISTINCT term_id) AS terms
FROM n GROUP BY 1, 2
"""
OVERLAPPING_TERMS_SQL = """
WITH v AS (
  SELECT DISTINCT id_bioguide, term_id, term_start, term_end FROM legislators_terms
  WHERE term_end IS NOT NULL AND term_end >= term_start
),
pairs AS (
  SELECT a.id_bioguide, count(*) AS overlapping_pairs FROM v a JOIN v b
    ON a.id_bioguide = b.id_bioguide AND a.term_id < b.term_id
   AND a.term_start <= b.term_end AND b.term_start <= a.term_end
  GROUP BY 1
),
ev AS (
  SELECT id_bioguide, term_start AS d, 0 AS k, term_id, 1 AS step FROM v
  UNION ALL SELECT id_bioguide, term_end, 1, term_id, -1 FROM v
),
conc AS (
  SELECT id_bioguide, max(o) AS max_concurrent FROM (
    SELECT id_bioguide, sum(step) OVER (PARTITION BY id_bioguide ORDER BY d, k, term_id
      ROWS UNBOUNDED PRECEDING) AS o FROM ev) GROUP BY 1
)
SELECT p.id_bioguide, p.overlapping_pairs, CAST(c.max_concurrent AS INTEGER) AS max_concurrent
FROM pairs p JOIN conc c USING (id_bioguide)
"""
STATE_SWITCHERS_SQL = """
WITH c AS (SELECT id_bioguide, term_id, term_start, upper(trim(state)) AS st FROM legislators_terms),
f AS (
  SELECT id_bioguide, st AS first_state FROM c WHERE st IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_bioguide ORDER BY term_start, term_id) = 1
)
SELECT c.id_bioguide, count(DISTINCT c.st) AS states, f.first_state
FROM c JOIN f USING (id_bioguide) GROUP BY c.id_bioguide, f.first_state HAVING count(DISTINCT c.st) >= 2
"""
PARTY_SWITCH_COUNTS_SQL = f"""
WITH p AS (
  SELECT id_bioguide, party,
    lag(party) OVER (PARTITION BY id_bioguide ORDER BY term_start, term_id) AS prev_party
  FROM {_DISTINCT_TERMS}
)
SELECT prev_party AS from_party, party AS to_party, count(*) AS switches, count(DISTINCT id_bioguide) AS legislators
FROM p WHERE prev_party IS NOT NULL AND party IS NOT NULL AND prev_party <> party GROUP BY 1, 2
"""
TERMS_BY_STATE_DECADE_SQL = """
SELECT state, CAST(year(term_start) // 10 * 10 AS INTEGER) AS decade,
  count(DISTINCT term_id) AS terms, count(DISTINCT id_bioguide) AS legislators
FROM legislators_terms GROUP BY 1, 2
"""
TOP_PARTIES_BY_LEGISLATORS_SQL = """
WITH g AS (
  SELECT party, count(DISTINCT id_bioguide) AS legislators, count(DISTINCT term_id) AS terms
  FROM legislators_terms WHERE party IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY legislators DESC, party) AS INTEGER) AS top_rank, party, legislators, terms
FROM g ORDER BY top_rank LIMIT 10
"""
SURVIVORSHIP_BY_FIRST_CENTURY_SQL = """
WITH a AS (
  SELECT id_bioguide, CAST((year(min(term_start)) - 1) // 100 + 1 AS INTEGER) AS first_century,
    year(max(term_start)) - year(min(term_start)) AS survived
  FROM legislators_terms GROUP BY 1
),
p AS (SELECT DISTINCT first_century, CAST(unnest(range(0, survived + 1)) AS INTEGER) AS period FROM a),
sz AS (SELECT first_century, count(*) AS cohort_size FROM a GROUP BY 1)
SELECT p.first_century, p.period, sz.cohort_size,
  (SELECT count(*) FROM a WHERE a.first_century = p.first_century AND a.survived >= p.period) AS cohort_retained,
  CAST((SELECT count(*) FROM a WHERE a.first_century = p.first_century AND a.survived >= p.period) AS DOUBLE)
    / sz.cohort_size AS pct_retained
FROM p JOIN sz USING (first_century)
"""
RETURNSHIP_REP_TO_SEN_SQL = f"""
WITH f AS (
  SELECT id_bioguide, term_start AS first_term, {_CHAMBER} AS first_chamber FROM legislators_terms
  QUALIFY row_number() OVER (PARTITION BY id_bioguide ORDER BY term_start, term_id) = 1
),
s AS (
  SELECT f.id_bioguide, min(t.term_start) AS first_sen FROM f JOIN legislators_terms t USING (id_bioguide)
  WHERE {_CHAMBER.replace("term_type", "t.term_type")} = 'sen' AND t.term_start > f.first_term GROUP BY 1
)
SELECT CAST((year(f.first_term) - 1) // 100 + 1 AS INTEGER) AS first_century, count(*) AS cohort_size,
  count(s.first_sen) AS became_sen,
  count(*) FILTER (WHERE year(s.first_sen) - year(f.first_term) <= 10) AS became_sen_10y,
  CAST(count(s.first_sen) AS DOUBLE) / count(*) AS pct
FROM f LEFT JOIN s USING (id_bioguide) WHERE f.first_chamber = 'rep' GROUP BY 1
"""
AGE_AT_FIRST_TERM_BY_CENTURY_SQL = """
WITH a AS (SELECT id_bioguide, min(term_start) AS first_term FROM legislators_terms GROUP BY 1),
p AS (SELECT DISTINCT id_bioguide, birthday FROM legislators WHERE birthday IS NOT NULL),
g AS (
  SELECT CAST((year(a.first_term) - 1) // 100 + 1 AS INTEGER) AS first_century, a.id_bioguide,
    year(a.first_term) - year(p.birthday)
      - CASE WHEN month(a.first_term) < month(p.birthday)
               OR (month(a.first_term) = month(p.birthday) AND day(a.first_term) < day(p.birthday))
             THEN 1 ELSE 0 END AS age
  FROM a JOIN p USING (id_bioguide)
)
SELECT first_century, count(DISTINCT id_bioguide) AS legislators, CAST(min(age) AS INTEGER) AS min_age,
  CAST(max(age) AS INTEGER) AS max_age, avg(age) AS avg_age
FROM g GROUP BY 1
"""
