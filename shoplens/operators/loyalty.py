"""How likely customers are to pay again soon.

A logistic regression learns from what customers did in an earlier period:
their payments up to its first day tell their habits, and the period itself
tells who came back. The same habits up to today then give everyone's chance.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECENT_DAYS = (30, 90, 180)
_UNKNOWN_TIME = dt.datetime(1970, 1, 1)


def payer_habits(pays: DataFrame, first_day: dt.date, days: int) -> DataFrame:
    """``user_id, habits, returned`` of every user with a payment before ``first_day``.

    ``habits`` is made from those earlier payments only: logarithms of their
    number, overall and in recent months, and of the days since the last and
    the first one. ``returned`` tells whether the user paid on one of the
    ``days`` days from ``first_day`` on. Payments without a user or time don't
    count. Payments combine per user before the shuffle.
    """
    start, end = (F.lit(d).cast("timestamp_ntz") for d in (first_day, first_day + dt.timedelta(days=days)))
    time = F.col("time_stamp")
    known = pays.where(F.col("user_id").isNotNull() & (time != F.lit(_UNKNOWN_TIME).cast("timestamp_ntz")) & (time < end))
    age = F.when(time < start, F.datediff(F.lit(first_day), F.to_date(time)))
    per_user = known.groupBy("user_id").agg(
        F.count(age).alias("before"), F.min(age).alias("last"), F.max(age).alias("first"),
        *[F.count_if(age <= recent).alias(f"within_{recent}") for recent in RECENT_DAYS],
        F.bool_or(time >= start).alias("returned"),
    ).where("before > 0")
    measures = ["before", "last", "first", *[f"within_{recent}" for recent in RECENT_DAYS]]
    return per_user.select("user_id", F.array(*[F.log1p(m) for m in measures]).alias("habits"), "returned")


def learn_returns(pays: DataFrame, first_day: dt.date, days: int = 30) -> LogisticRegressionModel:
    """A model of who pays again, learned from the last ``days`` days before ``first_day`` and the payments before them."""
    earlier = payer_habits(pays, first_day - dt.timedelta(days=days), days)
    examples = earlier.where(F.col("returned").isNotNull()).select("habits", F.col("returned").cast("double").alias("label"))
    # One blank example of each outcome keeps the fit defined when all customers did the same, or there are none.
    blank = F.array(*[F.lit(0.0)] * (3 + len(RECENT_DAYS))).alias("habits")
    blanks = pays.sparkSession.range(2).select(blank, F.col("id").cast("double").alias("label"))
    rows = examples.unionByName(blanks).select(array_to_vector("habits").alias("features"), "label")
    return LogisticRegression(maxIter=50, regParam=1e-4).fit(rows)


def predict_returns(pays: DataFrame, model: LogisticRegressionModel, first_day: dt.date, days: int = 30) -> DataFrame:
    """``user_id, probability, returned``: each earlier customer's chance of paying in the ``days`` days from ``first_day``.

    ``returned`` tells what happened, as far as ``pays`` reaches; it never enters ``probability``.
    """
    habits = payer_habits(pays, first_day, days).withColumn("features", array_to_vector("habits"))
    scored = model.transform(habits)
    return scored.select("user_id", F.get(vector_to_array("probability"), F.lit(1)).alias("probability"), "returned")


def prediction_errors(predicted: DataFrame) -> DataFrame:
    """``users, error, plain_error``: the mean squared error, and that of giving everyone the overall share of returns."""
    returned = F.col("returned").cast("double")
    return predicted.agg(
        F.count(F.lit(1)).alias("users"), F.avg((F.col("probability") - returned) ** 2).alias("error"),
        F.var_pop(returned).alias("plain_error"),
    )
