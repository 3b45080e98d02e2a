"""Published views hold what their jobs return."""

import pytest

from cohortlens.plans import retention_jobs as rj


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("name", rj.VIEWS)
def test_view_holds_the_result(spark, sf001, name):
    want = rows(rj.VIEWS[name][0](spark, sf001))
    assert want and rows(spark.table(name)) == want


def test_all_views_published_at_once(spark, sf001):
    every = rj.publish_retention_views(spark, sf001).cache()
    for name, (_, key) in rj.VIEWS.items():
        cohort = f"cast({key} AS string)" if key else "cast(null AS string)"
        view = spark.table(name).selectExpr(f"'{name}' AS view_name", f"{cohort} AS cohort", "period", "cohort_size", "cohort_retained", "pct_retained")
        assert rows(every.where(f"view_name = '{name}'")) == rows(view)
    assert spark.table("CalendarTable").count() == 92_773
