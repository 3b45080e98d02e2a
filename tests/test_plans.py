"""Plan shape: no nested-loop or Cartesian joins and no Python in the retention jobs,
pruned scans, and a hot legislator id never forming a window partition of raw rows."""

import pytest

from cohortlens.plans import career_jobs as cj
from cohortlens.plans import eviction_jobs as ev
from cohortlens.plans import model_jobs as mj
from cohortlens.plans import retention_jobs as rj
from cohortlens.plans import table_jobs as tj
from cohortlens.plans import term_jobs as tm
from cohortlens.plans.common import terms

JOBS = [
    rj.year_end_retention,
    rj.retention_by_first_year,
    rj.retention_by_gender_first_state,
    rj.retention_top_first_states,
    rj.cohort_retention_any_dimension,
    tm.monthly_active_legislators,
    tm.overlapping_terms,
    tm.service_spells,
    tm.party_switch_counts,
    tm.returnship_rep_to_sen,
    rj.legislator_first_term_state,
    rj.term_year_ends,
    rj.imputed_term_ends,
]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_pairwise_joins_or_python(spark, sf001, job):
    text = plan(job(spark, sf001))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(rj.year_end_retention(spark, sf001))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        assert "address" not in line and "phone" not in line


def test_profiling_filter_reaches_scan(spark, sf001):
    text = plan(ev.evictions_top_postcodes(spark, sf001))
    assert "PushedFilters: [IsNotNull(residential_commercial)" in text
    assert "ReadSchema: struct<docket_number:bigint,residential_commercial:string,eviction_postcode:string>" in text


def test_reelection_examples_send_no_summary_to_the_driver(spark, sf001):
    assert "BroadcastExchange" not in plan(mj.reelection_examples(spark, sf001))


def test_year_end_curve_joins_no_expanded_years(spark, sf001):
    assert "Join" not in plan(rj.retention_by_first_century(spark, sf001))


def test_profile_counts_each_column_alone(spark, sf001):
    text = plan(tj.column_profile(spark, sf001))
    assert "Expand" not in text and "full_name:string>" in text


def test_changes_of_stage_are_found_once(spark, sf001):
    assert "FileScan" not in plan(cj.career_stages(terms(spark, sf001)))
