"""Edge cases: empty input, missing ids and starts, reversed ends, ties at a top-k cutoff,
a cohort of a million entities, heavy hitters and quantiles against exact values.

All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from cohortlens.operators.profiling import column_profile, top_groups
from cohortlens.operators.retention import retention
from cohortlens.plans import term_jobs as tm
from cohortlens.sources.tables import TERMS_SCHEMA

D = dt.date
SCHEMA = "term_id long, id_bioguide string, term_start date, term_end date, state string, term_type string"


def test_empty_input_gives_empty_curve(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert retention(empty).count() == 0
    assert retention(empty, activity="start").count() == 0


def test_null_ids_and_starts_are_dropped_and_reversed_ends_count_in_period_zero(spark):
    rows = [
        (1, "a", D(2000, 1, 1), D(2003, 6, 1), "X", "rep"),
        (2, None, D(2000, 1, 1), D(2005, 1, 1), "X", "rep"),
        (3, "b", None, D(2005, 1, 1), "X", "rep"),
        (4, "c", D(2001, 5, 1), D(2000, 1, 1), "X", "rep"),
        (5, "c", D(2010, 5, 1), None, "X", "rep"),
    ]
    curve = {r["period"]: r["cohort_retained"] for r in retention(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert curve == {0: 2, 1: 1, 2: 1}


def test_top_k_ties_at_cutoff_go_to_smaller_key_with_nulls_first(spark):
    rows = [(i, "x", D(2000, 1, 1), None, s, "rep") for i, s in enumerate(["B", "B", "A", "A", "C", "C", None, None, "D"])]
    df = spark.createDataFrame(rows, SCHEMA)
    top = [tuple(r) for r in top_groups(df, ["state"], F.count(F.lit(1)), "n", 3).collect()]
    assert top == [(None, 2), ("A", 2), ("B", 2)]


def test_profile_of_missing_repeated_and_odd_values(spark):
    odd = [("a", 0.0, []), ("a", -0.0, [None]), ("", float("nan"), None), (None, float("nan"), []), (None, None, [None, 1])]
    schema = "`a.b` string, number double, list array<int>"
    got = column_profile({"odd": spark.createDataFrame(odd, schema), "empty": spark.createDataFrame([], schema)})
    assert {tuple(r) for r in got.collect()} == {
        ("odd", "a.b", 5, 3, 2), ("odd", "number", 5, 4, 2), ("odd", "list", 5, 4, 3),
        ("empty", "a.b", 0, 0, 0), ("empty", "number", 0, 0, 0), ("empty", "list", 0, 0, 0),
    }


def test_cohort_of_a_million_entities(spark):
    spells = spark.range(1_000_000).select(
        F.col("id").alias("term_id"),
        F.col("id").cast("string").alias("id_bioguide"),
        F.lit(D(2000, 1, 1)).alias("term_start"),
        F.lit(D(2002, 1, 5)).alias("term_end"),
    )
    rows = sorted(tuple(r) for r in retention(spells).collect())
    assert rows == [(0, 1_000_000, 1_000_000, 1.0), (1, 1_000_000, 1_000_000, 1.0)]


def test_heavy_hitters_and_quantiles_against_exact(spark, sf001):
    from cohortlens.plans.common import terms

    t = terms(spark, sf001)
    n = t.count()
    exact = {r[0]: r[1] for r in t.where(F.col("state").isNotNull()).groupBy("state").count().collect()}
    got = {r[0]: r[1] for r in tm.approx_top_states(spark, sf001).collect()}
    assert {s for s, c in exact.items() if c > n / 20} <= set(got)
    assert all(exact[s] >= n / 40 and exact[s] - n / 100 <= c <= exact[s] for s, c in got.items())

    rows = tm.approx_term_length_quantiles(spark, sf001).collect()
    assert {r["chamber"] for r in rows} == {"rep", "sen"}
    for r in rows:
        days = sorted(
            x[0]
            for x in tm.valid_intervals(tm.distinct_terms(spark, sf001))
            .where((F.col("term_end") <= F.lit(D(2100, 12, 31))) & (F.lower(F.trim("term_type")) == r["chamber"]))
            .select(F.datediff("term_end", "term_start"))
            .collect()
        )
        assert len(days) == r["terms"]
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            lo = days.index(r[name])
            hi = len(days) - 1 - days[::-1].index(r[name])
            target = q * len(days)
            assert lo - 0.01 * len(days) <= target <= hi + 1 + 0.01 * len(days)


def test_declared_schema_mismatch_fails(spark, scratch_dir):
    import pytest

    from cohortlens.sources.tables import load

    bad = spark.createDataFrame([(1, "x")], "term_id string, id_bioguide string")
    bad.write.mode("overwrite").parquet(f"{scratch_dir}/drift/legislators_terms.parquet")
    with pytest.raises(ValueError, match="schema mismatch"):
        load(spark, f"{scratch_dir}/drift", "legislators_terms")
    assert len(TERMS_SCHEMA.fields) == 15


def test_join_summary_matches_plain_join_with_a_hot_key(spark):
    from cohortlens.operators.skew import join_summary

    # Made-up rows: one key holds most of them, one key has no summary row.
    rows = spark.range(5000).select(
        F.col("id").alias("rid"),
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("key"),
    )
    summary = spark.createDataFrame([("hot", 1)] + [(f"k{i}", i) for i in range(1, 50)], "key string, v int")
    for how in ("left", "inner"):
        got = sorted(tuple(r) for r in join_summary(rows, summary, ["key"], F.col("rid"), how=how, rows_per_task=100).collect())
        want = sorted(tuple(r) for r in rows.join(summary, "key", how).select("rid", "key", "v").collect())
        assert got == want


def test_every_heavy_key_is_spread(spark):
    from cohortlens.operators.skew import heavy_keys

    # Made-up rows: 50 keys of 400 rows each, one of 4,000, and 100 keys of a single row.
    key = F.when(F.col("id") < 20_000, F.col("id") % 50).when(F.col("id") < 24_000, 50).otherwise(F.col("id"))
    rows = spark.range(24_100).select(key.alias("key"))
    salts = {r["key"]: r["_salts"] for r in heavy_keys(rows, ["key"], 100, 100_000).collect()}
    assert salts == {k: 4 for k in range(50)} | {50: 40}
    assert heavy_keys(rows, ["key"], 100, 10).count() == 1


def test_calendar_generators(spark):
    from cohortlens.functions.dates import calendar, month_series, year_ends

    ye = year_ends(spark).agg(F.count(F.lit(1)), F.min("year_end"), F.max("year_end")).first()
    assert tuple(ye) == (254, D(1770, 12, 31), D(2023, 12, 31))
    cal = calendar(spark)
    row = cal.agg(F.count(F.lit(1)), F.min("calendar_date"), F.max("calendar_date")).first()
    assert tuple(row) == (92_773, D(1770, 1, 1), D(2024, 1, 2))
    dec31 = cal.where((F.col("month_name") == "December") & (F.col("day_of_month") == 31)).count()
    assert dec31 == 254
    months = month_series(spark, D(2017, 1, 3), D(2024, 11, 19)).collect()
    assert len(months) == 95 and months[0][0] == D(2017, 1, 1) and months[-1][0] == D(2024, 11, 1)
