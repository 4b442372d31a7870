"""The chance that a user returns in the coming month, learned from the months before it."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.functions.dates import calendar_day, valid_start
from wharf.operators.sessions import session_periods_join

RECENT_MONTHS = 3
FEATURES = ("sessions", "days_since_last", "days_since_first", "rate", "active_share",
            *[f"sessions_{k}" for k in range(1, RECENT_MONTHS + 1)])


def user_months(sessions: DataFrame, times: DataFrame) -> DataFrame:
    """Per user and month: the number of active session days, and the first and last of these."""
    known = sessions.where(F.col("userid").isNotNull())
    started = times.where(valid_start("ts"))
    days = session_periods_join(known, started, ["userid"], calendar_day("ts"), False)
    once = days.select("userid", F.col("date").alias("day"), "sessionid").distinct()
    return once.groupBy("userid", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def _months_before(month: _dt.date, n: int) -> _dt.date:
    months = month.year * 12 + month.month - 1 - n
    return _dt.date(months // 12, months % 12 + 1, 1)


def _habits(months: DataFrame, month: _dt.date) -> DataFrame:
    """What each user did before ``month``, on a scale that suits a linear model, and if they came in it."""
    before = F.col("month") < F.lit(month)

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("sessions")).otherwise(0))

    recent = [total(F.col("month") == F.lit(_months_before(month, k))).alias(f"n{k}") for k in range(1, RECENT_MONTHS + 1)]
    users = months.where(F.col("month") <= F.lit(month)).groupBy("userid").agg(
        total(before).alias("n"), F.count_if(before).alias("months"),
        F.min(F.when(before, F.col("first_day"))).alias("first_day"),
        F.max(F.when(before, F.col("last_day"))).alias("last_day"),
        F.bool_or(~before).cast("double").alias("came"), *recent)
    since_first, since_last = (F.datediff(F.lit(month), F.col(c)) for c in ("first_day", "last_day"))
    values = [F.log1p("n"), F.log1p(since_last), F.log1p(since_first), F.log(F.col("n") / (since_first + 15)),
              F.col("months") / (since_first / 30 + 1), *[F.log1p(f"n{k}") for k in range(1, RECENT_MONTHS + 1)]]
    return users.where("n > 0").select("userid", "came", *[v.cast("double").alias(c) for v, c in zip(values, FEATURES, strict=True)])


def return_chances(months: DataFrame, month: _dt.date) -> DataFrame:
    """For every user seen before ``month``, the ``probability`` of a session in it.

    A logistic regression learns how the habits before the previous month decided who came in
    that month, over all users, and is applied to the habits before ``month``. Nothing from ``month`` on is used.
    Without an earlier month to learn from, everybody's chance is one half.
    """
    known = months.where(F.col("month") < F.lit(month))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    lessons = vectors.transform(_habits(known, _months_before(month, 1)))
    users = vectors.transform(_habits(known, month))
    if lessons.isEmpty():
        return users.select("userid", F.lit(0.5).alias("probability"))
    model = LogisticRegression(featuresCol="features", labelCol="came", regParam=1e-3).fit(lessons)
    return model.transform(users).select("userid", vector_to_array("probability")[1].alias("probability"))
