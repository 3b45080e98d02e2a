"""Expected results on the hand-made tables, worked out by hand from the rules."""

import datetime as dt

import pytest

from cohortlens.plans import eviction_jobs as ev
from cohortlens.plans import retention_jobs as rj
from fixture_tables import write_fixture

D = dt.date


@pytest.fixture(scope="module")
def tables(spark, scratch_dir):
    return write_fixture(spark, f"{scratch_dir}/golden")


def cells(df, *keys):
    return {tuple(r[k] for k in keys) + (r["period"],): r["cohort_retained"] for r in df.collect()}


def test_year_end_curve(spark, tables):
    df = rj.year_end_retention(spark, tables)
    assert cells(df) == {(0,): 7, (1,): 3, (2,): 2, (3,): 2}
    for r in df.collect():
        assert r["cohort_size"] == 7
        assert r["pct_retained"] == pytest.approx(r["cohort_retained"] / 7)


def test_start_curve_and_both_period_counts(spark, tables):
    expected = {(0,): 7, (2,): 1, (3,): 2}
    assert cells(rj.basic_retention(spark, tables)) == expected
    join = [tuple(r) for r in rj.start_period_counts_join(spark, tables).collect()]
    window = [tuple(r) for r in rj.start_period_counts_window(spark, tables).collect()]
    assert join == window == [(0, 7), (2, 1), (3, 2)]


def test_pivot(spark, tables):
    row = rj.basic_retention_pivot(spark, tables).collect()
    assert len(row) == 1
    r = row[0]
    assert r["cohort_size"] == 7
    assert r["year_0"] == 1.0 and r["year_1"] is None and r["year_4"] is None
    assert r["year_2"] == pytest.approx(1 / 7) and r["year_3"] == pytest.approx(2 / 7)


def test_by_first_year(spark, tables):
    got = cells(rj.retention_by_first_year(spark, tables), "first_year")
    assert got == {
        (1917, 0): 1, (1917, 3): 1,
        (1999, 0): 3, (1999, 1): 2, (1999, 2): 1, (1999, 3): 1,
        (2000, 0): 1, (2001, 0): 1,
        (2021, 0): 1, (2021, 1): 1, (2021, 2): 1,
    }


def test_by_century(spark, tables):
    got = cells(rj.retention_by_first_century(spark, tables), "first_century")
    assert got == {(20, 0): 5, (20, 1): 2, (20, 2): 1, (20, 3): 2, (21, 0): 2, (21, 1): 1, (21, 2): 1}


def test_by_first_state_breaks_ties_by_term_id(spark, tables):
    got = cells(rj.retention_by_first_state(spark, tables), "first_state")
    assert got == {
        ("CA", 0): 2, ("CA", 1): 1, ("CA", 2): 1,
        ("NY", 0): 3, ("NY", 1): 2, ("NY", 2): 1, ("NY", 3): 2,
        ("TX", 0): 1, ("PR", 0): 1,
    }


def test_top_first_states(spark, tables):
    got = cells(rj.retention_top_first_states(spark, tables), "first_state")
    assert {k[0] for k in got} == {"CA", "NY", "TX"}
    top = [tuple(r) for r in rj.top_states_by_terms(spark, tables).collect()]
    assert top == [(5, "NY"), (3, "CA"), (2, "TX"), (1, "PR")]


def test_gender_cohorts_and_anchor_window(spark, tables):
    assert cells(rj.retention_by_gender(spark, tables), "gender") == {
        ("F", 0): 3, ("F", 1): 2, ("F", 2): 2, ("F", 3): 1,
        ("M", 0): 3, ("M", 1): 1, ("M", 3): 1,
    }
    assert cells(rj.retention_by_gender_1917_1999(spark, tables), "gender") == {
        ("F", 0): 1, ("F", 1): 1, ("F", 2): 1, ("F", 3): 1,
        ("M", 0): 2, ("M", 1): 1, ("M", 3): 1,
    }
    assert cells(rj.retention_by_gender_first_state(spark, tables), "gender", "first_state") == {
        ("F", "NY", 0): 1, ("F", "NY", 1): 1, ("F", "NY", 2): 1, ("F", "NY", 3): 1,
        ("M", "NY", 0): 2, ("M", "NY", 1): 1, ("M", "NY", 3): 1,
    }
    filled = cells(rj.retention_by_gender_first_state_filled(spark, tables), "gender", "first_state")
    assert filled[("M", "NY", 2)] == 0 and len(filled) == 8


def test_year_end_expansion(spark, tables):
    rows = rj.term_year_ends(spark, tables).collect()
    assert len(rows) == 16
    empty = sorted(r["term_id"] for r in rows if r["year_end"] is None)
    assert empty == [4, 5, 11]
    assert sorted(r["year_end"] for r in rows if r["term_id"] == 10) == [D(2021, 12, 31), D(2022, 12, 31), D(2023, 12, 31)]


def test_imputed_ends(spark, tables):
    got = {r["term_id"]: r["term_end"] for r in rj.imputed_term_ends(spark, tables).collect()}
    assert got == {
        1: D(2001, 1, 6), 2: D(2007, 1, 3), 3: D(2001, 12, 31), 4: D(2002, 1, 1), 5: D(2005, 3, 1),
        6: D(2007, 1, 1), 7: D(2003, 1, 1), 8: D(1919, 1, 1), 9: D(1922, 2, 28), 10: D(2027, 1, 3), 11: None,
    }


def test_first_terms_sorted(spark, tables):
    rows = [tuple(r) for r in rj.legislator_first_terms(spark, tables).collect()]
    assert rows == [
        ("e1", D(1999, 1, 6)), ("e2", D(1999, 12, 31)), ("e3", D(2000, 1, 1)), ("e4", D(2001, 1, 1)),
        ("e5", D(1917, 1, 1)), ("e6", D(2021, 1, 3)), ("e7", D(1999, 6, 1)),
    ]


def test_profiling_counts(spark, tables):
    assert ev.eviction_record_count(spark, tables).collect()[0][0] == 6
    assert ev.eviction_distinct_cases(spark, tables).collect()[0][0] == 3
    by = {r["borough"]: r["count_of_evictions"] for r in ev.eviction_cases_by_borough(spark, tables).collect()}
    assert by == {"north": 3, "south": 1, "east": 0, None: 1}
