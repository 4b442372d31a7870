"""Sessions joined to their start times, and the active-user reports on them.

Inputs are a session table ``(userid, sessionid, channel)`` and a session
time table ``(sessionid, ts)``. The plain join matches equal session ids,
so NULL ids match nothing; the null-safe join also pairs every NULL-id row
of one side with every NULL-id row of the other, as a dataframe merge does.

The counting reports never build the product of repeated rows. The time
table is first reduced to its distinct ``(sessionid, period)`` pairs, with a
map-side partial aggregate before a shuffle that hashes on both columns (so
a session logged many times still spreads over many tasks). Each session
row then meets at most one row per period its session started in, so the
join's output stays linear in the session table, and a session id holding
a large share of rows is a skewed join key that adaptive execution splits.
The session table itself is not de-duplicated before the join: it is the
largest input, and its repeats are absorbed by the final distinct count,
Spark's two-phase distinct aggregate, partially aggregated before each
shuffle, so a very active user is no hot spot either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.functions.dates import calendar_day, month_label

SESSION_COLUMNS = ("userid", "sessionid", "channel")
TIME_COLUMNS = ("sessionid", "ts")

# Relative standard deviation asked of HyperLogLog++ (4096 registers, about 3 KB per
# sketch): estimates land within 5% at over three standard deviations.
APPROX_RSD = 0.02


def period_column(period: str, ts: str = "ts") -> Column:
    """The grouping key of a session start: first day of its 'month', Monday of its 'week', or its 'day'.

    Months group on a DATE, a 4-byte key, and only the aggregated rows are
    turned into 'YYYY-MM' text (see ``period_label``).
    """
    if period == "month":
        return F.trunc(calendar_day(ts), "month")
    if period == "week":
        return F.trunc(calendar_day(ts), "week")
    if period == "day":
        return calendar_day(ts)
    raise ValueError(f"unknown period {period!r}")


def period_label(period: str, key: str = "date") -> Column:
    """The reported value of a grouping key: 'YYYY-MM' text for months, the DATE otherwise."""
    return (month_label(key) if period == "month" else F.col(key)).alias(key)


def join_sessions(sessions: DataFrame, times: DataFrame, null_safe: bool = False) -> DataFrame:
    """One row per matching pair: ``userid, sessionid, channel, ts`` as stored."""
    s = sessions.select(*SESSION_COLUMNS)
    t = times.select(*TIME_COLUMNS)
    matched = s.join(t, "sessionid", "inner").select(*SESSION_COLUMNS, "ts")
    if not null_safe:
        return matched
    # NULL ids are one key, whose pairs a join on it would make in a single task.
    parts = sessions.sparkSession.sparkContext.defaultParallelism
    without_id = s.where(F.col("sessionid").isNull()).repartition(parts)
    return matched.unionByName(without_id.crossJoin(t.where(F.col("sessionid").isNull()).select("ts")))


def session_periods_join(
    sessions: DataFrame,
    times: DataFrame,
    session_values: Sequence[str],
    time_value: Column,
    null_safe: bool,
) -> DataFrame:
    """Join session rows with the distinct (sessionid, period) pairs of the time table."""
    s = sessions.select("sessionid", *session_values)
    t = times.select("sessionid", time_value.alias("date"))
    if not null_safe:
        s = s.where(F.col("sessionid").isNotNull())
        t = t.where(F.col("sessionid").isNotNull())
    t = t.distinct().withColumnRenamed("sessionid", "__t_sessionid")
    cond = s["sessionid"].eqNullSafe(t["__t_sessionid"]) if null_safe else s["sessionid"] == t["__t_sessionid"]
    return s.join(t, cond, "inner").drop("__t_sessionid")


def active_users(
    sessions: DataFrame,
    times: DataFrame,
    period: str = "month",
    by: Sequence[str] = (),
    null_safe: bool = False,
    approx: bool = False,
) -> DataFrame:
    """Distinct non-NULL users per period (and ``by`` columns) over matched sessions.

    Returns ``date`` (month text or calendar day), the ``by`` columns and
    ``user_count``. A group whose matched sessions have only NULL users
    counts 0. With ``approx`` the count is a HyperLogLog++ estimate, merged
    from small per-partition sketches instead of an exact distinct.
    """
    pairs = session_periods_join(sessions, times, ["userid", *by], period_column(period), null_safe)
    keys = ["date", *by]
    if approx:
        count = F.approx_count_distinct("userid", APPROX_RSD)
    else:
        count = F.count_distinct("userid")
    counted = pairs.groupBy(*keys).agg(count.cast("bigint").alias("user_count"))
    return counted.select(period_label(period), *by, "user_count")


def retention(sessions: DataFrame, times: DataFrame) -> DataFrame:
    """Per month: distinct active users and how many of them are active again the next month.

    Each distinct ``(month, userid)`` pair (non-NULL users and months, matched sessions) counts
    for its own month and, as a return, for the month before, so the sessions
    are joined once. Returns ``month``,
    ``active_users``, ``retained_next_month`` and ``retention`` (their ratio).
    """
    pairs = (
        session_periods_join(sessions, times, ["userid"], period_column("month"), False)
        .where(F.col("userid").isNotNull() & F.col("date").isNotNull())
        .select("date", "userid")
        .distinct()
    )
    own = F.struct("date", F.lit(True).alias("active"))
    before = F.struct(F.add_months("date", -1).alias("date"), F.lit(False).alias("active"))
    months = pairs.select("userid", F.inline(F.array(own, before))).groupBy("date", "userid").agg(
        F.bool_or("active").alias("active"), F.bool_or(~F.col("active")).alias("again"))
    counted = months.where("active").groupBy("date").agg(
        F.count(F.lit(1)).alias("active_users"), F.count_if("again").alias("retained_next_month")
    )
    return counted.select(
        period_label("month").alias("month"),
        "active_users",
        "retained_next_month",
        (F.col("retained_next_month") / F.col("active_users")).alias("retention"),
    )


def conflicting_sessions(sessions: DataFrame, times: DataFrame) -> DataFrame:
    """Per month: matched sessions, and those recorded under two or more users or channels.

    The least and greatest non-NULL user and channel of each session are
    taken before the join, so a session with very many rows joins as one; they differ
    exactly when there are two or more distinct values. Returns ``month``, ``sessions``,
    ``many_users``, ``many_channels`` and ``conflicting`` (either).
    """
    values = sessions.groupBy("sessionid").agg(
        (F.min("userid") < F.max("userid")).alias("users"),
        (F.min("channel") < F.max("channel")).alias("channels"),
    )
    per_session = session_periods_join(values, times, ["users", "channels"], period_column("month"), False)
    users = F.coalesce(F.col("users"), F.lit(False))
    channels = F.coalesce(F.col("channels"), F.lit(False))
    counted = per_session.groupBy("date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(users).alias("many_users"),
        F.count_if(channels).alias("many_channels"),
        F.count_if(users | channels).alias("conflicting"),
    )
    return counted.select(period_label("month").alias("month"), "sessions", "many_users", "many_channels", "conflicting")


def sessions_by_group(sessions: DataFrame, times: DataFrame, by: Sequence[str] = ("channel",)) -> DataFrame:
    """Distinct matched sessions per month and ``by`` columns, as ``sessions``.

    Repeated rows are dropped before the join, so each joined row is one session of its group.
    """
    different = sessions.select("sessionid", *by).distinct()
    pairs = session_periods_join(different, times, list(by), period_column("month"), False)
    counted = pairs.groupBy("date", *by).agg(F.count(F.lit(1)).alias("sessions"))
    return counted.select(period_label("month"), *by, "sessions")


def preview(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows under ``order`` (ascending, NULLs last): a defined top-n."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)


def join_quality(sessions: DataFrame, times: DataFrame) -> DataFrame:
    """One row describing how the two session tables fit together.

    ``usc_rows``, ``st_rows``: row counts; ``usc_null_sessions``,
    ``st_null_sessions``: rows with a NULL session id; over distinct
    non-NULL session ids, ``matched`` (in both), ``without_time`` (sessions
    only), ``without_user`` (times only), ``many_users`` (two or more
    distinct users), ``many_times`` (two or more distinct start times);
    ``repeated_rows``: rows of either table beyond the first copy of an
    identical row, NULLs equal.

    Each table is read once: identical rows are counted first, then summed up per session, and all
    figures come from the join of these two summaries. NULL session ids are one row of each
    summary, which matches nothing.
    """
    def per_session(df: DataFrame, value: str, prefix: str) -> DataFrame:
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        # Two or more distinct non-NULL values exactly when the least and greatest differ.
        return copies.groupBy("sessionid").agg(
            F.sum("n").alias(f"{prefix}_n"), F.sum(F.col("n") - 1).alias(f"{prefix}_repeats"),
            F.coalesce(F.min(value) < F.max(value), F.lit(False)).alias(f"{prefix}_many"))

    both = per_session(sessions.select(*SESSION_COLUMNS), "userid", "usc").join(
        per_session(times.select(*TIME_COLUMNS), "ts", "st"), "sessionid", "full_outer")
    known, in_s, in_t = F.col("sessionid").isNotNull(), F.col("usc_n").isNotNull(), F.col("st_n").isNotNull()

    def total(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")

    repeats = F.coalesce("usc_repeats", F.lit(0)) + F.coalesce("st_repeats", F.lit(0))
    return both.agg(
        total(F.col("usc_n")).alias("usc_rows"),
        total(F.col("st_n")).alias("st_rows"),
        total(F.when(~known, F.col("usc_n"))).alias("usc_null_sessions"),
        total(F.when(~known, F.col("st_n"))).alias("st_null_sessions"),
        F.count_if(known & in_s & in_t).alias("matched"),
        F.count_if(known & in_s & ~in_t).alias("without_time"),
        F.count_if(known & ~in_s & in_t).alias("without_user"),
        F.count_if(known & F.col("usc_many")).alias("many_users"),
        F.count_if(known & F.col("st_many")).alias("many_times"),
        total(repeats).alias("repeated_rows"),
    )
