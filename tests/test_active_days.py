"""Reports from the stored daily table, the payload archive and return predictions."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql, duckdb_rows
from wharf.operators.active_days import rolling_active_users
from wharf.plans import active_days, returning

T, D = dt.datetime, dt.date


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql", [
    (active_days.active_user_windows, active_days.ACTIVE_USER_WINDOWS_SQL),
    (active_days.monthly_channel_users_stored, active_days.MONTHLY_CHANNEL_USERS_STORED_SQL),
], ids=["windows", "months"])
def test_reports_match_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, tables), tables, sql)


def test_windows_count_a_user_once_and_skip_idle_days(spark):
    days = [(D(2021, 1, 1), 1), (D(2021, 1, 2), 1), (D(2021, 1, 8), 1), (D(2021, 1, 8), 2), (D(2021, 1, 31), 3), (D(2021, 1, 31), 3)]
    got = rolling_active_users(spark.createDataFrame(days, "day DATE, userid BIGINT")).orderBy("day").collect()
    assert [(r.day.day, *r[1:]) for r in got] == [(1, 1, 1, 1), (2, 1, 1, 1), (8, 2, 2, 2), (31, 1, 1, 3)]


def _landing(spark, *bodies):
    rows = [(k, 7, T(2021, 1, 1 + k), T(2021, 1, 1 + k), body) for k, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "payload_id BIGINT, location_id BIGINT, fetched_at TIMESTAMP_NTZ, arrived_at TIMESTAMP_NTZ, body STRING")


def test_return_chances_are_better_than_the_mean(spark, sf001):
    got = returning.user_return_prediction(spark, sf001)
    came = spark.createDataFrame(duckdb_rows(sf001, """
        SELECT s.userid, bool_or(t.ts >= '2021-12-01' AND t.ts < '2022-01-01')::INT
        FROM user_session_channel s JOIN session_timestamp t ON s.sessionid = t.sessionid
        WHERE s.userid IS NOT NULL AND t.ts <> '1970-01-01' GROUP BY 1 HAVING MIN(t.ts) < '2021-12-01'""")[1], "userid BIGINT, came INT")
    assert got.count() == came.count() == got.select("userid").distinct().count()
    row = got.join(came, "userid").agg(
        F.count("*").alias("n"), F.avg("came").alias("s"), F.avg((F.col("probability") - F.col("came")) ** 2).alias("error")).first()
    assert row.n == came.count() and row.error <= 0.7 * row.s * (1 - row.s)


def test_predictions_without_earlier_months_are_even(spark, sf0001):
    assert {r.probability for r in returning.user_return_prediction(spark, sf0001, "2021-02-01").collect()} == {0.5}
    assert returning.user_return_prediction(spark, sf0001, "1960-01-01").count() == 0
