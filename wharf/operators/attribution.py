"""The channels that won users and brought them back.

Both session tables are reduced before they are joined: the session table to one row per user and
session, with the least channel, and the time table to one row per session (and month). Repeated
rows are absorbed by these partial aggregates, so the join's output never exceeds the distinct
user sessions. The first and last row of a user are then the least values of a struct, found by
one partially aggregated shuffle on the user; no task holds all sessions of a user.

Text is compared by its UTF-8 bytes, as Spark does by default. ``min`` ignores NULL, so a NULL
channel is taken only where a user's session has no other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharf.functions.dates import calendar_day, month_label, valid_start


def _user_sessions(sessions: DataFrame) -> DataFrame:
    known = sessions.where(F.col("userid").isNotNull() & F.col("sessionid").isNotNull())
    return known.groupBy("userid", "sessionid").agg(F.min("channel").alias("channel"))


def _earliest(*order: str) -> Column:
    """The channel of the row that comes first under ``order``, with the columns that decide it."""
    return F.min(F.struct(*order, "sessionid", "channel"))


def first_and_last_channels(sessions: DataFrame, times: DataFrame) -> DataFrame:
    """Per user: distinct sessions, first and last start time, and the channels of those sessions.

    Of several sessions with that time the least session id decides. Returns ``userid``,
    ``sessions``, ``first_ts``, ``first_channel``, ``last_ts`` and ``last_channel``.
    """
    starts = times.where(F.col("sessionid").isNotNull() & valid_start("ts")).groupBy("sessionid").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    # Counted back from a fixed time, so that the latest start has the least value.
    back = F.timestamp_diff("MICROSECOND", F.col("last_ts"), F.lit("1970-01-01").cast("timestamp_ntz")).alias("back")
    pairs = _user_sessions(sessions).join(starts, "sessionid").select("*", back)
    users = pairs.groupBy("userid").agg(
        F.count(F.lit(1)).alias("sessions"), _earliest("first_ts").alias("first"), F.max("last_ts").alias("last_ts"),
        _earliest("back").alias("last"))
    return users.select("userid", "sessions", "first.first_ts", F.col("first.channel").alias("first_channel"), "last_ts",
                        F.col("last.channel").alias("last_channel"))


def cohort_retention(sessions: DataFrame, times: DataFrame) -> DataFrame:
    """How many users of each first month and first channel had a session in each later month.

    Returns ``cohort_month``, ``channel``, ``months_later``, ``users``, ``cohort_users`` and
    ``retention``, their ratio.
    """
    month = F.trunc(calendar_day("ts"), "month").alias("month")
    starts = times.where(F.col("sessionid").isNotNull() & valid_start("ts")).groupBy("sessionid", month).agg(
        F.min("ts").alias("ts"))
    months = _user_sessions(sessions).join(starts, "sessionid").groupBy("userid", "month").agg(_earliest("ts").alias("first"))
    # At most one row per calendar month and user is left here.
    of_user, of_cohort = Window.partitionBy("userid"), Window.partitionBy("cohort_month", "channel")
    placed = months.select("month", F.min("first").over(of_user).alias("first")).select(
        F.trunc(calendar_day("first.ts"), "month").alias("cohort_month"), "first.channel", "month")
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    counted = placed.groupBy("cohort_month", "channel", later).agg(F.count(F.lit(1)).alias("users"))
    cohort = F.max(F.when(F.col("months_later") == 0, F.col("users"))).over(of_cohort)
    return counted.withColumn("cohort_users", cohort).select(
        month_label("cohort_month").alias("cohort_month"), "channel", "months_later", "users", "cohort_users",
        (F.col("users") / F.col("cohort_users")).alias("retention"))
