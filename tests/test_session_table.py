"""The shared session table, channel attribution and cohorts, against plain SQL and small cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_matches_sql
from wharf.operators.attribution import first_and_last_channels
from wharf.operators.nps import nps_by_channel
from wharf.operators.session_table import judge_sessions
from wharf.plans import nps
from wharf.plans import session_table as jobs
from wharf.plans.workspace import new_workspace

T = dt.datetime
BROKEN = T(1970, 1, 1)
CASES = [
    (jobs.session_table_refresh, jobs.SESSION_TABLE_REFRESH_SQL),
    (jobs.user_channel_attribution, jobs.USER_CHANNEL_ATTRIBUTION_SQL),
    (jobs.channel_cohort_retention, jobs.CHANNEL_COHORT_RETENTION_SQL),
    (nps.nps_by_channel, nps.NPS_BY_CHANNEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=lambda c: getattr(c, "__name__", ""))
def test_jobs_match_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, tables), tables, sql)


def _sessions(spark, rows):
    return spark.createDataFrame(rows, "userid BIGINT, sessionid STRING, channel STRING")


def _times(spark, rows):
    return spark.createDataFrame(rows, "sessionid STRING, ts TIMESTAMP_NTZ")


def test_sessions_are_judged_once_with_all_reasons(spark):
    sessions = _sessions(spark, [
        (1, "good", " Ads"), (1, "good", "ads "), (None, "good", None), (1, "two users", "ads"), (2, "two users", "ads"),
        (1, "two channels", "ads"), (1, "two channels", "mail"), (None, "nobody", "ads"), (1, "no time", None), (1, None, "ads")])
    times = _times(spark, [("good", T(2021, 1, 2)), ("good", T(2021, 1, 1)), ("good", BROKEN), ("two users", T(2021, 1, 1)),
                           ("two channels", T(2021, 1, 1)), ("no time", BROKEN), ("no time", None), ("unknown", T(2021, 1, 1))])
    got = {r.sessionid: r for r in judge_sessions(sessions, times).collect()}
    assert {k: r.reason for k, r in got.items()} == {
        "good": None, "two users": "several users", "two channels": "several channels",
        "nobody": "no user, no start time", "no time": "no start time", "unknown": "no user"}
    assert tuple(got["good"])[:4] == ("good", 1, "ads", T(2021, 1, 1))


def test_each_session_is_published_or_quarantined(spark, odd_dir):
    ws = new_workspace(spark, "session_table")
    table = jobs.session_table_refresh(spark, odd_dir, ws)
    good = [r.sessionid for r in table.select("sessionid").collect()]
    bad = [r.sessionid for r in jobs.quarantined_sessions(spark, ws).collect()]
    ids = [spark.read.parquet(f"{odd_dir}/{t}.parquet").select("sessionid") for t in ("user_session_channel", "session_timestamp")]
    known = {r.sessionid for r in ids[0].union(ids[1]).distinct().collect()} - {None}
    assert sorted(good + bad) == sorted(known)
    before = sorted(map(tuple, table.collect()), key=str)
    assert sorted(map(tuple, jobs.session_table_refresh(spark, odd_dir, ws).collect()), key=str) == before


def test_attribution_breaks_ties_by_session_and_channel_bytes(spark):
    sessions = _sessions(spark, [
        (1, "b", "x"), (1, "a", "é"), (1, "a", "z"), (1, "a", None), (1, "c", None), (2, "a", "mail"), (3, "late", "x"), (None, "a", "y")])
    times = _times(spark, [("a", T(2021, 1, 1)), ("b", T(2021, 1, 1)), ("c", T(2021, 2, 1)), ("b", T(2021, 2, 1)), ("late", BROKEN)])
    got = {r.userid: tuple(r)[1:] for r in first_and_last_channels(sessions, times).collect()}
    assert got == {1: (3, T(2021, 1, 1), "z", T(2021, 2, 1), "x"), 2: (1, T(2021, 1, 1), "mail", T(2021, 1, 1), "mail")}


def test_attribution_needs_no_window(spark, sf001):
    plan = jobs.user_channel_attribution(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "partial_min" in plan


def test_a_response_counts_once_in_each_channel(spark):
    responses = spark.createDataFrame([(1, 10), (2, 0), (3, None), (4, 9)], "id BIGINT, score INT")
    respondents = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (3, 8), (4, None)], "id BIGINT, userid BIGINT")
    sessions = _sessions(spark, [(7, "a", "x"), (7, "b", "x"), (7, "b", "y"), (8, None, None), (None, "d", "x")])
    got = {r.channel: (r.responses, r.positive, r.negative, r.nps) for r in nps_by_channel(responses, respondents, sessions).collect()}
    assert got == {"x": (2, 50.0, 50.0, 0), "y": (2, 50.0, 50.0, 0), None: (1, 0.0, 0.0, 0)}
