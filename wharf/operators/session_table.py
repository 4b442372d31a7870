"""One judged row per session, from the table of who opened it and the table of when it started."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.functions.dates import valid_start

SESSION_TABLE_COLUMNS = ("sessionid", "userid", "channel", "ts")

#: Why a session is unusable. A session can have several of these faults.
NO_USER, MANY_USERS, MANY_CHANNELS, NO_START = "no user", "several users", "several channels", "no start time"


def judge_sessions(sessions: DataFrame, times: DataFrame) -> DataFrame:
    """Every session id of either table once, with its values and the reasons against using it.

    Channels are compared without outer spaces and in lower case. A start time that is NULL or
    1970-01-01 00:00:00 doesn't count. Returns ``sessionid``, ``userid`` (the least), ``channel``
    (the least), ``ts`` (the earliest) and ``reason``, NULL for a usable session.

    The tables are laid one under the other and grouped once, so there is one shuffle instead of
    one for each table and a join, and a session with very many rows arrives as one row per
    partition. Two values differ exactly when the least and the greatest do.
    """
    opened = sessions.select(
        "sessionid", "userid", F.lower(F.trim("channel")).alias("channel"), F.lit(None).cast("timestamp_ntz").alias("ts"))
    started = times.select(
        "sessionid", F.lit(None).cast("long").alias("userid"), F.lit(None).cast("string").alias("channel"),
        F.when(valid_start("ts"), F.col("ts")).alias("ts"))
    known = opened.unionByName(started).where(F.col("sessionid").isNotNull())
    judged = known.groupBy("sessionid").agg(
        F.min("userid").alias("userid"), F.max("userid").alias("last_user"),
        F.min("channel").alias("channel"), F.max("channel").alias("last_channel"), F.min("ts").alias("ts"))
    reasons = F.concat_ws(
        ", ",
        F.when(F.col("userid").isNull(), NO_USER),
        F.when(F.col("userid") != F.col("last_user"), MANY_USERS),
        F.when(F.col("channel") != F.col("last_channel"), MANY_CHANNELS),
        F.when(F.col("ts").isNull(), NO_START))
    return judged.select(*SESSION_TABLE_COLUMNS, F.nullif(reasons, F.lit("")).alias("reason"))
