"""Learned and forecast outputs: re-election from term history, and eviction volume.

Both are fitted on Spark: features and labels are DataFrame expressions, the classifier
is Spark ML, and the forecast's per-borough regressions are grouped aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.clean import chamber
from cohortlens.operators.intervals import neighbours
from cohortlens.plans.eviction_jobs import EXTRACT_LAST_MONTH, evictions_monthly_filled
from cohortlens.plans.common import evictions
from cohortlens.sources.tables import ensure_checkpoint_dir
from cohortlens.plans.term_jobs import LATEST_PLAUSIBLE_END, distinct_terms, valid_intervals

ID = "id_bioguide"
FEATURES = [
    "is_sen",
    "length_days",
    "years_in_office",
    "short_term",
    "special",
    "appointed",
    "party_known",
    "prior_terms",
    "gap_before",
    "continuing",
]


def reelection_examples(spark: SparkSession, tables_dir: str, within_years: int = 3) -> DataFrame:
    """One row per distinct, valid term: features known when the term ends, the start of
    the legislator's next term, and ``label`` 1 when that start comes on or after this term's
    end, at most ``within_years`` later. ``observed`` is false where the data end
    before the label could be known."""
    t = valid_intervals(distinct_terms(spark, tables_dir)).where(F.col("term_end") <= F.lit(LATEST_PLAUSIBLE_END))
    t = t.where(F.col(ID).isNotNull()).select(
        ID, "term_id", "term_start", "term_end", chamber("term_type").alias("chamber"), "how", "party"
    )
    placed = neighbours(
        t.withColumn("_bucket", F.year("term_start")), [ID], "_bucket", ["term_start", "term_id"], before=["term_end"], after=["term_start"]
    )
    horizon = t.agg(F.max("term_start")).first()[0]
    known_until = F.add_months(F.lit(horizon), -12 * within_years)
    length = F.datediff("term_end", "term_start")
    nominal = F.when(F.col("chamber") == "sen", 6 * 365).otherwise(2 * 365)
    gap = F.datediff("term_start", "prev_term_end")
    out = placed.select(
        ID,
        "term_id",
        "term_end",
        (F.col("chamber") == "sen").cast("double").alias("is_sen"),
        length.cast("double").alias("length_days"),
        (F.year("term_start") - F.year("first_term_start")).cast("double").alias("years_in_office"),
        (length < nominal - 30).cast("double").alias("short_term"),
        (F.col("how") == "special-election").cast("double").alias("special"),
        (F.col("how") == "appointment").cast("double").alias("appointed"),
        F.col("party").isNotNull().cast("double").alias("party_known"),
        F.col("rows_before").cast("double").alias("prior_terms"),
        F.least(F.coalesce(gap, F.lit(3650)), F.lit(3650)).cast("double").alias("gap_before"),
        (F.coalesce(gap, F.lit(9999)) <= 1).cast("double").alias("continuing"),
        F.col("next_term_start").alias("next_start"),
        F.coalesce(F.col("next_term_start").between(F.col("term_end"), F.add_months("term_end", 12 * within_years)), F.lit(False))
        .cast("double")
        .alias("label"),
        (F.col("term_end") <= known_until).alias("observed"),
    )
    return out.na.fill(0.0, subset=["special", "appointed", "is_sen"])


def reelection_model(
    spark: SparkSession, tables_dir: str, split: dt.date = dt.date(1990, 1, 1), within_years: int = 3
) -> DataFrame:
    """Fit a logistic regression on terms whose label was known by ``split`` (they ended
    ``within_years`` or more before it) and score the observed terms ending on or after it: ``(id_bioguide, term_id, term_end, label, probability,
    prediction)``. Held out by time, so the score measures prediction of later terms."""
    ensure_checkpoint_dir(spark)
    ex = reelection_examples(spark, tables_dir, within_years).where(F.col("observed")).checkpoint(eager=True)
    train = ex.where(F.add_months("term_end", 12 * within_years) < F.lit(split))
    test = ex.where(F.col("term_end") >= F.lit(split))
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
        ]
    )
    model = pipe.fit(train)
    scored = model.transform(test)
    return scored.select(
        ID,
        "term_id",
        "term_end",
        "label",
        vector_to_array("probability")[1].alias("probability"),
        "prediction",
    )


def last_whole_month(spark: SparkSession, tables_dir: str) -> dt.date:
    """The last month, up to the extract's, that has evictions until its last day or is
    followed by a month with some."""
    days = evictions(spark, tables_dir).where(F.col("executed_date") < F.add_months(F.lit(EXTRACT_LAST_MONTH), 1))
    last = days.agg(F.max("executed_date")).first()[0] or EXTRACT_LAST_MONTH
    following = last + dt.timedelta(days=1)
    return (following.replace(day=1) - dt.timedelta(days=1)).replace(day=1)


def eviction_volume_forecast(
    spark: SparkSession,
    tables_dir: str,
    last_month: dt.date | None = None,
    horizon: int = 12,
    fit_months: int = 6,
    pause: tuple[dt.date, dt.date] = (dt.date(2020, 3, 1), dt.date(2021, 12, 1)),
    damping: float = 0.0,
) -> DataFrame:
    """Monthly executed evictions per borough for the ``horizon`` months after
    ``last_month`` (default: the last month that the extract covers whole):
    ``(borough, month, forecast, lower, upper)``.

    The level is the mean of the last ``fit_months`` months of seasonally adjusted counts
    (dockets, latest delivery each) per borough, plus ``damping`` times the fitted linear
    trend, multiplied back by the borough's month-of-year index from the history outside
    the ``pause``. The band is two standard deviations of the adjusted counts. On
    backtests cut at November 2022 and November 2023 a flat 6-month level beat both a
    naive 12-month mean and an undamped 24-month trend. History after ``last_month`` is ignored, so the
    same function backtests on an earlier cut-off."""
    last_month = last_month or last_whole_month(spark, tables_dir)
    history = evictions_monthly_filled(spark, tables_dir).where(F.col("month") <= F.lit(last_month))
    return forecast_from_history(history, last_month, horizon, fit_months, pause, damping)


def forecast_from_history(
    history: DataFrame,
    last_month: dt.date,
    horizon: int = 12,
    fit_months: int = 6,
    pause: tuple[dt.date, dt.date] = (dt.date(2020, 3, 1), dt.date(2021, 12, 1)),
    damping: float = 0.0,
    spread_months: int = 12,
) -> DataFrame:
    """The forecast of :func:`eviction_volume_forecast` from ``(borough, month, dockets)``.

    ``damping`` scales the fitted trend: 0 forecasts the recent seasonally adjusted mean,
    1 extends the fitted line. The band's spread is measured over the last
    ``spread_months`` months (at least the fit window)."""
    normal = history.where(~F.col("month").between(F.lit(pause[0]), F.lit(pause[1])))
    level = normal.groupBy("borough").agg(F.avg("dockets").alias("_level"))
    season = (
        normal.groupBy("borough", F.month("month").alias("_moy"))
        .agg(F.avg("dockets").alias("_m"))
        .join(level, "borough")
        .select("borough", "_moy", F.when(F.col("_level") > 0, F.col("_m") / F.col("_level")).otherwise(1.0).alias("_season"))
    )
    t = F.months_between(F.col("month"), F.lit(last_month)).cast("int")
    adjusted = (
        history.where(t > -max(fit_months, spread_months))
        .withColumn("_moy", F.month("month"))
        .join(season, ["borough", "_moy"])
        .select("borough", t.cast("double").alias("_t"), (F.col("dockets") / F.greatest(F.col("_season"), F.lit(0.05))).alias("_y"))
    )
    spread = adjusted.groupBy("borough").agg(F.stddev_samp("_y").alias("_spread"))
    recent = adjusted.where(F.col("_t") > -fit_months)
    fit = recent.groupBy("borough").agg(
        F.regr_slope("_y", "_t").alias("_slope"),
        F.regr_intercept("_y", "_t").alias("_icpt"),
        F.regr_count("_y", "_t").alias("_n"),
        F.avg("_y").alias("_mean"),
        F.regr_syy("_y", "_t").alias("_syy"),
        F.regr_sxy("_y", "_t").alias("_sxy"),
        F.regr_sxx("_y", "_t").alias("_sxx"),
    )
    resid_var = (F.col("_syy") - F.col("_sxy") * F.col("_sxy") / F.col("_sxx")) / F.greatest(F.col("_n") - 2, F.lit(1))
    line_sd = F.sqrt(F.greatest(F.coalesce(resid_var, F.lit(0.0)), F.lit(0.0)))
    steps = fit.join(spread, "borough").select(
        "borough",
        (F.coalesce("_slope", F.lit(0.0)) * F.lit(damping)).alias("_slope"),
        (F.coalesce("_icpt", "_mean") if damping > 0 else F.col("_mean")).alias("_icpt"),
        (line_sd if damping > 0 else F.coalesce("_spread", F.lit(0.0))).alias("_sd"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"),
    ).withColumn("month", F.add_months(F.lit(last_month), F.col("_h")))
    out = steps.withColumn("_moy", F.month("month")).join(season, ["borough", "_moy"])
    base = F.col("_icpt") + F.col("_slope") * F.col("_h")
    return out.select(
        "borough",
        "month",
        F.greatest(base * F.col("_season"), F.lit(0.0)).alias("forecast"),
        F.greatest((base - 2 * F.col("_sd")) * F.col("_season"), F.lit(0.0)).alias("lower"),
        F.greatest((base + 2 * F.col("_sd")) * F.col("_season"), F.lit(0.0)).alias("upper"),
    )
