"""Relations that must hold between jobs, on the sf0.01 tables and on the copy with
nulls, repeats and repeated keys."""

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.retention import retention
from cohortlens.plans import eviction_jobs as ev
from cohortlens.plans import retention_jobs as rj
from cohortlens.plans.common import terms


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from conftest import DATA_DIR

    return f"{DATA_DIR}/{request.param}"


def counts(df, *keys):
    return {tuple(r[k] for k in keys) + (r["period"],): r["cohort_retained"] for r in df.collect()}


def per_period(df):
    out = {}
    for r in df.collect():
        out[r["period"]] = out.get(r["period"], 0) + r["cohort_retained"]
    return out


def test_join_and_window_period_counts_agree(spark, folder):
    assert rj.start_period_counts_join(spark, folder).collect() == rj.start_period_counts_window(spark, folder).collect()


@pytest.mark.parametrize(
    "job", [rj.retention_by_first_year, rj.retention_by_first_century, rj.retention_by_first_state], ids=lambda j: j.__name__
)
def test_cohorts_partition_the_whole_curve(spark, folder, job):
    whole = {k[0]: v for k, v in counts(rj.year_end_retention(spark, folder)).items()}
    assert per_period(job(spark, folder)) == whole


def test_top_states_curve_is_part_of_first_state_curve(spark, folder):
    all_states = counts(rj.retention_by_first_state(spark, folder), "first_state")
    top = counts(rj.retention_top_first_states(spark, folder), "first_state")
    assert top and all(all_states[k] == v for k, v in top.items())
    assert len({k[0] for k in top}) <= 3


def test_repeated_and_reordered_rows_change_no_curve(spark, folder):
    t = terms(spark, folder)
    doubled = t.unionByName(t.sample(fraction=0.5, seed=3)).repartition(7, "term_start")
    for kwargs in ({}, {"activity": "start"}, {"first_attrs": {"first_state": F.col("state")}, "by": ["first_state"]}):
        keys = kwargs.get("by", [])
        assert counts(retention(doubled, **kwargs), *keys) == counts(retention(t, **kwargs), *keys)


def test_ratios_and_period_zero(spark, folder):
    for r in rj.retention_by_first_year(spark, folder).collect():
        assert 0 < r["pct_retained"] <= 1
        if r["period"] == 0:
            assert r["pct_retained"] == 1.0


def test_case_counts_are_ordered(spark, folder):
    rows = ev.eviction_record_count(spark, folder).first()[0]
    distinct = ev.eviction_distinct_cases(spark, folder).first()[0]
    per_borough = sum(r[1] for r in ev.eviction_cases_by_borough(spark, folder).collect())
    assert distinct <= per_borough <= rows


def test_approximate_counts_within_bounds(spark, folder):
    exact = ev.eviction_distinct_cases(spark, folder).first()[0]
    approx = ev.approx_distinct_cases(spark, folder).first()[0]
    assert abs(approx - exact) <= 0.05 * exact
    exact_b = {r[0]: r[1] for r in ev.eviction_distinct_cases_by_borough(spark, folder).collect()}
    approx_b = {r[0]: r[1] for r in ev.approx_distinct_cases_by_borough(spark, folder).collect()}
    assert set(exact_b) == set(approx_b)
    for k, v in exact_b.items():
        assert abs(approx_b[k] - v) <= (2 if v < 40 else 0.05 * v)
    ex = counts(rj.retention_by_first_year(spark, folder), "first_year")
    ap = counts(rj.approx_retention_by_first_year(spark, folder), "first_year")
    assert set(ex) == set(ap)
    for k, v in ex.items():
        assert abs(ap[k] - v) <= (2 if v < 40 else 0.05 * v)
