"""Active users from a stored table of who was active on which day.

The table has one row per day, user and channel. Reports over any span of days then need neither
the raw session tables nor their join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharf.functions.dates import calendar_day
from wharf.operators.sessions import period_label, session_periods_join

WINDOWS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}  # days that each figure looks back, today included


def active_days(sessions: DataFrame, times: DataFrame) -> DataFrame:
    """The distinct ``day``, ``userid`` and ``channel`` of matched sessions with a user and a start time."""
    known = sessions.where(F.col("userid").isNotNull())
    pairs = session_periods_join(known, times.where(F.col("ts").isNotNull()), ["userid", "channel"], calendar_day("ts"), False)
    return pairs.select(F.col("date").alias("day"), "userid", "channel").distinct()


def rolling_active_users(days: DataFrame, windows: dict[str, int] | None = None) -> DataFrame:
    """For each day with activity, the distinct users of that day and of the days before it.

    ``windows`` names the figures and their lengths in days. An active day keeps its user in a
    window of n days until n days later, or until the user's next active day takes over. So
    each active day adds one where it begins and takes one away where it ends, and a running
    sum over the calendar gives distinct counts: no day is copied into the windows that hold it. Only
    the daily sums, one row per calendar day, pass through a single task.
    """
    windows = windows or WINDOWS
    of_user = Window.partitionBy("userid").orderBy("day")
    spells = days.select("userid", "day").distinct().select("day", F.lead("day").over(of_user).alias("next_day"))

    def change(day, name: str | None, by: int):
        figures = [F.lit(by if name in (None, n) else 0).alias(n) for n in windows]
        return F.struct(day.alias("day"), F.lit(name is None).alias("active"), *figures)

    ends = [change(F.least(F.date_add("day", length), F.col("next_day")), name, -1) for name, length in windows.items()]
    changes = spells.select(F.inline(F.array(change(F.col("day"), None, 1), *ends)))
    daily = changes.groupBy("day").agg(F.bool_or("active").alias("active"), *[F.sum(n).alias(n) for n in windows])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("day", "active", *[F.sum(n).over(so_far).alias(n) for n in windows]).where("active").drop("active")


def monthly_from_days(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct users per month (and ``by`` columns) as ``date`` and ``user_count``."""
    months = days.groupBy(F.trunc("day", "month").alias("date"), *by).agg(F.count_distinct("userid").alias("user_count"))
    return months.select(period_label("month"), *by, "user_count")
