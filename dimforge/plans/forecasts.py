"""Forecasts learned from the hit log's own past."""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.plans.activity import user_activity

_HISTORY = 56  # days that a forecast looks back; with the week after them they fit into 63 bits
_FEATURES = ["rate", "idle", "recent"]


def _state(days: DataFrame, seen: int, horizon: int) -> DataFrame:
    """Features of every user with an active day among the first ``seen`` ones, and whether the days after them are empty."""
    past = days.withColumn("past", F.col("mask").bitwiseAND(F.lit((1 << seen) - 1))).where("past <> 0 OR earlier")
    return past.select(
        "key",
        F.log((F.bit_count("past") + 0.5) / (seen + 1)).alias("rate"),
        ((seen - F.when(F.col("past") == 0, 0).otherwise(F.length(F.bin("past")))) / horizon).alias("idle"),
        (F.bit_count(F.shiftright("past", max(seen - horizon, 0))) / horizon).alias("recent"),
        (F.shiftright("mask", seen).bitwiseAND(F.lit((1 << horizon) - 1)) == 0).cast("double").alias("label"),
    )


def _shift(margins: np.ndarray, weights: np.ndarray, share: float) -> float:
    """What to add to log-odds so that the weighted mean of their probabilities is ``share``."""
    low, high = -30.0, 30.0
    for _ in range(60):
        middle = (low + high) / 2
        if np.sum(weights / (1 + np.exp(-(margins + middle)))) < share * weights.sum():
            low = middle
        else:
            high = middle
    return (low + high) / 2


def absence_forecast(active: DataFrame, key: str, day: str, cutoff: dt.date, first: dt.date, horizon: int = 7) -> DataFrame:
    """Chance that each key has no active day in the ``horizon`` days after ``cutoff``: ``key`` and ``probability``.

    ``active`` holds active days from ``first`` on; repeats count once.  A logistic regression learns from up to
    four earlier cutoffs, a horizon apart, whose outcomes were known at ``cutoff``.  Its rows are counts per
    combination of features, so what it reads is bounded by the number of days, not of keys.  The chances are then
    shifted so that their mean is the share that stayed away after the latest of these cutoffs, as histories get
    longer from one cutoff to the next.  Without a known outcome the chances are about even.
    """
    start = max(first, cutoff - dt.timedelta(days=_HISTORY - 1))
    length = (cutoff - start).days + 1
    at = F.datediff(F.col(day), F.lit(start))
    bit = F.when(at >= 0, F.call_function("shiftleft", F.lit(1).cast("long"), F.greatest(at, F.lit(0)))).otherwise(F.lit(0))
    known = active.where(F.col(key).isNotNull() & (F.col(day) <= F.lit(cutoff)))
    days = known.groupBy(F.col(key).alias("key")).agg(F.bit_or(bit).alias("mask"), F.bool_or(at < 0).alias("earlier"))
    cutoffs = [length - k * horizon for k in range(1, 5) if length - k * horizon >= horizon]
    even = active.sparkSession.createDataFrame([(math.log(0.5), 0.5, 0.5, label, 0.5) for label in (0.0, 1.0)], "rate double, idle double, recent double, label double, weight double")
    past = [_state(days, seen, horizon).groupBy(*_FEATURES, "label").agg(F.count(F.lit(1)).cast("double").alias("weight")) for seen in cutoffs]
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(assembler.transform(reduce(DataFrame.unionByName, past, even)))
    scored = model.transform(assembler.transform(_state(days, length, horizon).drop("label")))
    scored = scored.select("key", vector_to_array("rawPrediction")[1].alias("margin"))
    share = past[0].agg(F.sum(F.col("weight") * F.col("label")) / F.sum("weight")).first()[0] if past else None
    shift = 0.0
    if share is not None:
        found = scored.groupBy("margin").agg(F.count(F.lit(1)).alias("n")).collect()  # a row per combination of features
        shift = _shift(np.array([r["margin"] for r in found]), np.array([r["n"] for r in found]), share)
    return scored.select("key", (1 / (1 + F.exp(-(F.col("margin") + shift)))).alias("probability"))


def weekly_churn_forecast(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2023, 1, 24)) -> DataFrame:
    """Each user's chance of staying away in the week after ``cutoff``, learned from the weeks before it."""
    month = cutoff.replace(day=1)
    forecast = absence_forecast(user_activity(spark, root, month), "user_id", "active_date", cutoff, month)
    return forecast.select(F.col("key").alias("user_id"), F.col("probability").alias("churn_probability"))
