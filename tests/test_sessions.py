"""Active-user and session reports against plain SQL, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import duckdb_rows
from wharf.operators.sessions import active_users, join_quality, join_sessions


def _approx_ok(spark, tables_dir, job, exact_sql, keys):
    cols, exact = duckdb_rows(tables_dir, exact_sql)
    exact_by_key = {tuple(r[: len(keys)]): r[-1] for r in exact}
    got = {tuple(r[: len(keys)]): r[-1] for r in job(spark, tables_dir).collect()}
    assert set(got) == set(exact_by_key)
    within5 = 0
    for k, n in exact_by_key.items():
        est = got[k]
        if n < 40:
            assert abs(est - n) <= 2, (k, est, n)
        else:
            assert abs(est - n) <= 0.15 * n, (k, est, n)
        if n == 0 or abs(est - n) <= 0.05 * n:
            within5 += 1
    assert within5 >= 0.95 * len(exact_by_key)


def _small(spark):
    # Hand-made sessions: NULL user, NULL session id on both sides, an orphan time.
    sessions = spark.createDataFrame(
        [(1, "s1", "web"), (1, "s2", "ads"), (2, "s3", "web"), (2, "s4", "web"), (None, "s5", "web"),
         (3, "s6", "ads"), (4, None, "ads"), (1, "s1", "web")],
        "userid BIGINT, sessionid STRING, channel STRING",
    )
    ntz = dt.datetime.fromisoformat
    times = spark.createDataFrame(
        [("s1", ntz("2021-11-01 00:00:00")), ("s2", ntz("2021-11-30 23:59:59")), ("s3", ntz("2021-11-15 12:00:00")),
         ("s4", ntz("2021-12-01 00:00:00")), ("s5", ntz("2021-12-02 00:00:00")), (None, ntz("2021-12-03 00:00:00")),
         ("s9", ntz("2021-12-04 00:00:00")), ("s6", None)],
        "sessionid STRING, ts TIMESTAMP_NTZ",
    )
    return sessions, times


def test_small_monthly_active_users(spark):
    s, t = _small(spark)
    got = active_users(s, t).orderBy(F.col("date").asc_nulls_last()).collect()
    assert [tuple(r) for r in got] == [("2021-11", 2), ("2021-12", 1), (None, 1)]


def test_small_null_safe_matches_null_ids(spark):
    s, t = _small(spark)
    got = active_users(s, t, null_safe=True).orderBy(F.col("date").asc_nulls_last()).collect()
    assert [tuple(r) for r in got] == [("2021-11", 2), ("2021-12", 2), (None, 1)]


def test_small_by_channel_counts_each_channel(spark):
    s, t = _small(spark)
    got = active_users(s, t, by=["channel"]).collect()
    assert sorted((r.date or "", r.channel, r.user_count) for r in got) == [
        ("", "ads", 1), ("2021-11", "ads", 1), ("2021-11", "web", 2), ("2021-12", "web", 1)
    ]


def test_small_only_null_users_count_zero(spark):
    s, t = _small(spark)
    s = s.where(F.col("sessionid") == "s5")
    got = active_users(s, t).collect()
    assert [tuple(r) for r in got] == [("2021-12", 0)]


def test_join_keeps_every_pair(spark):
    s, t = _small(spark)
    assert join_sessions(s, t).count() == 7
    assert join_sessions(s, t, null_safe=True).count() == 8


def test_quality_small(spark):
    s, t = _small(spark)
    row = join_quality(s, t).first().asDict()
    assert row == {
        "usc_rows": 8, "st_rows": 8, "usc_null_sessions": 1, "st_null_sessions": 1, "matched": 6,
        "without_time": 0, "without_user": 1, "many_users": 0, "many_times": 0, "repeated_rows": 1,
    }


def test_small_retention(spark):
    from wharf.operators.sessions import retention

    s, t = _small(spark)
    got = sorted(tuple(r) for r in retention(s, t).collect())
    # November: users 1 and 2; December: user 2 only (s4), so one of two stays.
    assert got == [("2021-11", 2, 1, 0.5), ("2021-12", 1, 0, 0.0)]


def test_hot_session_on_both_sides_does_not_multiply(spark):
    # Made-up skew: one session id on 3000 session rows and 3000 start times over three months.
    n = 3000
    sessions = spark.range(n).select(F.col("id").alias("userid"), F.lit("hot").alias("sessionid"), F.lit("web").alias("channel"))
    months = F.element_at(F.array(*[F.lit(dt.datetime(2021, m, 5)).cast("timestamp_ntz") for m in (1, 2, 3)]),
                          (F.col("id") % 3 + 1).cast("int"))
    times = spark.range(n).select(F.lit("hot").alias("sessionid"), months.alias("ts"))
    got = sorted(tuple(r) for r in active_users(sessions, times).collect())
    assert got == [("2021-01", n), ("2021-02", n), ("2021-03", n)]
    from wharf.operators.sessions import session_periods_join

    # The join sees at most one time row per (session, month): n session rows x 3 months.
    assert session_periods_join(sessions, times, ["userid"], F.trunc(F.to_date("ts"), "month"), False).count() == 3 * n


def test_pairs_of_null_ids_are_made_by_many_tasks(spark):
    s = spark.range(400).selectExpr("id AS userid", "CAST(NULL AS STRING) AS sessionid", "'web' AS channel")
    t = spark.range(50).selectExpr("CAST(NULL AS STRING) AS sessionid", "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS ts")
    tasks = join_sessions(s, t, null_safe=True).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 20_000
    assert len(tasks) > 1 and max(r["count"] for r in tasks) < 10_000
