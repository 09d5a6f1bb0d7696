"""Early-warning risk of reaching the points threshold within the next three months.

Features describe each licence's record up to a snapshot date; a logistic
regression (Spark ML) is trained on an earlier snapshot whose outcome window
has already closed by the score date, then applied at the score date.  Only
records dated on or before the score date are used anywhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointwatch.functions.dates import as_date, in_window, leaves_window_on
from pointwatch.operators import timeline
from pointwatch.plans.feeds import scored_violations
from pointwatch.rules import DRIVER_RULE
from pointwatch.session import job_dir

FEATURES = [
    "points",
    "violations",
    "points_3m",
    "points_6m",
    "points_12m",
    "expiring_3m",
    "max_points",
    "days_since_last",
]


def snapshot_features(scored: DataFrame, snapshot: str, horizon_months: int = 3) -> DataFrame:
    """Per licence with an in-window record at `snapshot` and below the threshold."""
    snap = as_date(snapshot)
    recs = scored.filter(in_window("violation_date", snap, DRIVER_RULE.months))
    pts = F.col("points").cast("double")
    leaves = leaves_window_on("violation_date", DRIVER_RULE.months)
    feats = recs.groupBy("license_id").agg(
        F.sum(pts).alias("points"),
        F.count(F.lit(1)).cast("double").alias("violations"),
        *[
            F.sum(F.when(in_window("violation_date", snap, m), pts).otherwise(0.0)).alias(f"points_{m}m")
            for m in (3, 6, 12)
        ],
        F.sum(F.when(leaves <= F.add_months(snap, horizon_months), pts).otherwise(0.0)).alias("expiring_3m"),
        F.max(pts).alias("max_points"),
        F.datediff(snap, F.max("violation_date")).cast("double").alias("days_since_last"),
    )
    return feats.filter(F.col("points") < DRIVER_RULE.threshold)


def crossing_labels(scored: DataFrame, start: str, end: str) -> DataFrame:
    """license_id, label = 1 when the licence has a crossing dated in [start, end]."""
    x = timeline.crossings(scored, DRIVER_RULE).filter(
        F.col("crossing_date").between(as_date(start), as_date(end))
    )
    return x.select("license_id").distinct().withColumn("label", F.lit(1.0))


def _shift(date_text: str, months: int) -> str:
    d = dt.date.fromisoformat(date_text)
    m = d.month - 1 + months
    y, m = d.year + m // 12, m % 12 + 1
    import calendar

    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1])).isoformat()


def score_risk(
    scored: DataFrame, score_date: str, model_dir: str, horizon_months: int = 3
) -> DataFrame:
    """license_id, risk for the population at `score_date`.

    The fitted pipeline is saved to `model_dir` and reloaded before scoring, so
    the model that produced the scores is kept with the run (and the in-memory
    training summary, which is not needed for scoring, is dropped).
    """
    usable = scored.filter(F.col("violation_date") <= as_date(score_date))
    train_date = _shift(score_date, -horizon_months)
    label_start = (dt.date.fromisoformat(train_date) + dt.timedelta(days=1)).isoformat()
    train = snapshot_features(usable, train_date, horizon_months).join(
        crossing_labels(usable, label_start, score_date), "license_id", "left"
    ).fillna({"label": 0.0})
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    ).fit(train)
    model.write().overwrite().save(model_dir)
    model = PipelineModel.load(model_dir)
    current = snapshot_features(usable, score_date, horizon_months)
    scored_now = model.transform(current)
    return scored_now.select(
        "license_id", vector_to_array("probability")[1].alias("risk")
    )


def crossing_risk_scores(spark: SparkSession, data_dir: str, score_date: str = "2025-08-31") -> DataFrame:
    return score_risk(
        scored_violations(spark, data_dir), score_date, f"{job_dir(spark, 'risk_model')}/pipeline"
    )
