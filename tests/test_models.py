"""Held-out checks of the learned and forecast outputs."""

import datetime as dt
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cohortlens.plans import model_jobs as mj
from cohortlens.plans.eviction_jobs import evictions_monthly_filled

DATA_DIR = os.environ["TEST_DATA_DIR"]


def test_reelection_model_beats_chance_on_later_terms(spark, sf001):
    scored = mj.reelection_model(spark, sf001).cache()
    assert scored.count() > 100
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(scored)
    assert auc > 0.53
    row = scored.agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= row[0] <= row[1] <= 1.0


@pytest.mark.parametrize("cut", [dt.date(2022, 11, 1), dt.date(2023, 11, 1)])
def test_forecast_beats_the_mean_of_twelve_months(spark, cut):
    tables = f"{DATA_DIR}/sf0.1"
    actual = evictions_monthly_filled(spark, tables).where((F.col("month") > F.lit(cut)) & (F.col("month") <= F.add_months(F.lit(cut), 12)))
    history = evictions_monthly_filled(spark, tables).where(F.col("month") <= F.lit(cut))
    fc = mj.forecast_from_history(history, cut, horizon=12)
    naive = history.where(F.col("month") > F.add_months(F.lit(cut), -12)).groupBy("borough").agg(F.avg("dockets").alias("naive"))
    joined = actual.join(fc, ["borough", "month"]).join(naive, "borough")
    err = joined.agg(
        F.avg(F.abs(F.col("forecast") - F.col("dockets"))).alias("model"),
        F.avg(F.abs(F.col("naive") - F.col("dockets"))).alias("naive"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert err["n"] == 60
    assert err["model"] < err["naive"]


def test_forecast_shape(spark, sf001):
    rows = mj.eviction_volume_forecast(spark, sf001).collect()
    assert len(rows) == 5 * 12
    assert all(r["lower"] <= r["forecast"] <= r["upper"] for r in rows)
    assert {r["month"] for r in rows} == {dt.date(2024 + (10 + h - 1) // 12, (10 + h - 1) % 12 + 1, 1) for h in range(1, 13)}
