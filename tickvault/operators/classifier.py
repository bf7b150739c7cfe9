"""A six-hour direction classifier over the stored indicators, trained on the past only.

The split is in time: the newest share of labelled facts (20% by default) is held out, and every
fact at or after the split time is scored. Labels and forward prices never enter the features.
Training is Spark ML logistic regression on standardised features, so it runs distributed and is
deterministic for the same inputs and settings.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from fractions import Fraction

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import config
from tickvault.sources.lake import new_run_id

LABEL = "target_direction_next_6h"
FEATURES = ["rsi_24h", "z_score_24h", "pct_change_since_last", "hour_of_day", "day_of_week"]
"""Stored fact columns the model reads; encoded below into numeric model inputs."""


def split_time(labelled: DataFrame, holdout: float = 0.2, col: str = "event_time") -> dt.datetime | None:
    """The newest time ``s`` with at least ``holdout`` of ``labelled`` at or after it.

    Exact and distributed: an hourly histogram (one row per hour of the span) finds the hour
    holding the boundary, and a histogram of that hour's distinct times finds ``s`` in it.
    """
    n = labelled.count()
    if n == 0:
        return None
    k = math.ceil(Fraction(holdout).limit_denominator(10**6) * n)
    hour = F.floor(F.unix_micros(col) / F.lit(config.HOUR_US)).cast("long")
    per_hour = sorted(labelled.groupBy(hour.alias("h")).count().collect(), key=lambda r: -r.h)
    above = 0
    for r in per_hour:
        if above + r["count"] >= k:
            times = labelled.where(hour == F.lit(r.h)).groupBy(col).count().collect()
            for t in sorted(times, key=lambda x: x[col], reverse=True):
                above += t["count"]
                if above >= k:
                    return t[col]
        above += r["count"]
    return None


def model_inputs(facts: DataFrame) -> DataFrame:
    """Numeric model inputs from the feature columns; a missing indicator reads as neutral."""
    hour = F.col("hour_of_day").cast("double")
    angle = hour * F.lit(2 * math.pi / 24)
    dow = F.col("day_of_week").cast("int")
    cols = [
        F.coalesce(F.col("rsi_24h"), F.lit(50.0)).alias("f_rsi"),
        F.coalesce(F.col("z_score_24h"), F.lit(0.0)).alias("f_z"),
        F.coalesce(F.col("pct_change_since_last"), F.lit(0.0)).alias("f_pct"),
        F.sin(angle).alias("f_hour_sin"),
        F.cos(angle).alias("f_hour_cos"),
    ] + [F.when(dow == d, 1.0).otherwise(0.0).alias(f"f_dow{d}") for d in range(2, 8)]
    return facts.select("fact_sk", "event_time", F.col(LABEL).cast("double").alias("label"), *cols)


INPUTS = ["f_rsi", "f_z", "f_pct", "f_hour_sin", "f_hour_cos"] + [f"f_dow{d}" for d in range(2, 8)]


def train_and_score(facts: DataFrame, model_dir: str | None = None, holdout: float = 0.2,
                    reg: float = 0.01, max_iter: int = 100) -> DataFrame:
    """``fact_sk, probability_up, predicted`` for every fact at or after the split time.

    Trains on labelled facts strictly before the split. With ``model_dir`` the fitted pipeline is
    saved there together with its feature list and split time.
    """
    labelled = facts.where(F.col(LABEL).isNotNull())
    s = split_time(labelled, holdout)
    data = model_inputs(facts)
    if s is None:
        return data.where(F.lit(False)).select(
            "fact_sk", F.lit(None).cast("double").alias("probability_up"), F.lit(None).cast("int").alias("predicted"))
    train = data.where(F.col("label").isNotNull() & (F.col("event_time") < F.lit(s)))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=INPUTS, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter),
    ])
    model = pipeline.fit(train)
    if model_dir is not None:
        save_model(model, model_dir, s)
    scored = model.transform(data.where(F.col("event_time") >= F.lit(s)))
    p = vector_to_array("probability")[1]
    return scored.select("fact_sk", p.alias("probability_up"),
                         F.when(p >= 0.5, 1).otherwise(0).alias("predicted"))


def save_model(model: PipelineModel, model_dir: str, split: dt.datetime) -> None:
    """Persist the fitted pipeline with its feature list and split time beside it."""
    path = f"{model_dir.rstrip('/')}/run={new_run_id()}"
    model.write().save(f"{path}/pipeline")
    meta = json.dumps({"features": FEATURES, "inputs": INPUTS, "split_time": split.isoformat(),
                       "label": LABEL})
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(meta,)], "value string").coalesce(1).write.mode("errorifexists").text(f"{path}/meta")
