"""Written tables: a rerun replaces them for readers, and an upsert applied twice or in
another order leaves the same current table."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cohortlens.plans import eviction_jobs as ev
from cohortlens.plans import table_jobs as tj
from cohortlens.plans.common import evictions
from cohortlens.sources import read_table
from cohortlens.sources.tables import table_root


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_validate_terms_rerun_replaces_both_tables(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/validated"
    first = rows(tj.validate_terms(spark, sf001, out_dir=out))
    second = rows(tj.validate_terms(spark, sf001, out_dir=out))
    assert first == second
    clean = read_table(spark, f"{out}/clean_terms")
    bad = read_table(spark, f"{out}/quarantine_terms")
    assert clean.count() + bad.count() == len(first)
    assert clean.where(F.col("term_type").isin("rep", "sen")).count() == clean.count()
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_written_dimension_and_dedup_replace_earlier_versions(spark, sf001, scratch_dir):
    for job, arg in ((tj.clean_legislators, "out_path"), (tj.dedupe_legislators_terms, "out_path")):
        path = f"{scratch_dir}/{job.__name__}"
        a = rows(job(spark, sf001, **{arg: path}))
        b = rows(job(spark, sf001, **{arg: path}))
        assert a == b == rows(read_table(spark, path))
        with pytest.raises(AnalysisException):  # never several versions at once
            spark.read.parquet(path)


def test_default_tables_outlive_the_session_and_never_mix(spark, sf001, odd):
    mine = rows(ev.dedupe_evictions_latest(spark, sf001))
    ev.dedupe_evictions_latest(spark, odd)
    assert rows(ev.dedupe_evictions_latest(spark, sf001)) == mine
    root = table_root(spark, sf001, "evictions", "current_evictions")
    assert root == table_root(spark.newSession(), sf001, "evictions", "current_evictions")
    assert spark.sparkContext.getCheckpointDir() not in root
    assert rows(ev.current_evictions(spark.newSession(), root)) == mine


def test_upsert_is_idempotent_and_order_free(spark, sf001, scratch_dir):
    root = f"{scratch_dir}/current"
    once = rows(ev.dedupe_evictions_latest(spark, sf001, root=root))
    twice = rows(ev.dedupe_evictions_latest(spark, sf001, root=root))
    assert once == twice
    e = evictions(spark, sf001)
    late, early = e.where(F.col("loaded_at") >= F.lit("2022-01-01")), e.where(F.col("loaded_at") < F.lit("2022-01-01"))
    other = f"{scratch_dir}/current_reversed"
    ev.upsert_latest(late, other)
    assert rows(ev.upsert_latest(early, other)) == once
