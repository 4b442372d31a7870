"""Response versions and their periods, and past NPS figures, against plain SQL and small cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_matches_sql
from wharf.operators.history import nps_at_month_ends, versions
from wharf.plans import nps_history as jobs
from wharf.plans import replication
from wharf.plans.workspace import new_workspace

T = dt.datetime
CASES = [(jobs.nps_history_refresh, jobs.NPS_HISTORY_REFRESH_SQL), (jobs.nps_as_reported, jobs.NPS_AS_REPORTED_SQL)]


def _nps(spark, rows):
    return spark.createDataFrame(rows, "id BIGINT, created_at TIMESTAMP_NTZ, score INT")


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=lambda c: getattr(c, "__name__", ""))
def test_jobs_match_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, tables), tables, sql)


def test_periods_join_up_and_end_open(spark):
    copy = _nps(spark, [(1, None, 2), (1, T(2021, 1, 1), 5), (1, T(2021, 1, 1), 7), (1, T(2021, 1, 1), None), (2, None, None)])
    now = _nps(spark, [(1, T(2021, 3, 1), 5), (3, T(2021, 1, 5), None)])
    got = versions([copy, now], "id", "created_at", ["score"]).orderBy("id", "valid_from").collect()
    assert [tuple(r) for r in got] == [
        (1, 2, None, T(2021, 1, 1), False), (1, 7, T(2021, 1, 1), T(2021, 3, 1), False), (1, 5, T(2021, 3, 1), None, True),
        (2, None, None, None, True), (3, None, T(2021, 1, 5), None, True)]


def test_the_later_source_gives_the_score_even_if_null(spark):
    copy, now = _nps(spark, [(1, T(2021, 1, 1), 9)]), _nps(spark, [(1, T(2021, 1, 1), None)])
    assert [r.score for r in versions([copy, now], "id", "created_at", ["score"]).collect()] == [None]


def test_current_versions_equal_an_upsert(spark, sf001):
    current = jobs.nps_history_refresh(spark, sf001).where("is_current").select("id", "valid_from", "score")
    merged = replication.load_upsert(spark, sf001).select("id", "created_at", "score")
    assert sorted(map(tuple, current.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)


def test_a_refresh_keeps_versions_that_both_tables_have_lost(spark, tmp_path):
    ws = new_workspace(spark, "history")

    def refresh(name, copy, now):
        _nps(spark, copy).write.parquet(str(tmp_path / name / "nps_loaded.parquet"))
        _nps(spark, now).write.parquet(str(tmp_path / name / "nps_source.parquet"))
        table = jobs.nps_history_refresh(spark, str(tmp_path / name), ws)
        return sorted((r.id, r.score, r.is_current) for r in table.collect())

    assert refresh("first", [(1, T(2021, 1, 1), 3)], [(1, T(2021, 2, 1), 6)]) == [(1, 3, False), (1, 6, True)]
    later = refresh("later", [(1, T(2021, 2, 1), 6)], [(1, T(2021, 5, 1), 9)])
    assert later == [(1, 3, False), (1, 6, False), (1, 9, True)]
    assert refresh("again", [(1, T(2021, 2, 1), 6)], [(1, T(2021, 5, 1), 9)]) == later


def test_figures_at_month_ends_follow_edits(spark):
    copy = _nps(spark, [(1, T(2021, 1, 3), 2), (1, T(2021, 1, 9), 8), (2, None, 0), (3, T(2021, 3, 1), None)])
    now = _nps(spark, [(1, T(2021, 3, 2), 10)])
    got = nps_at_month_ends(versions([copy, now], "id", "created_at", ["score"])).orderBy("month").collect()
    assert [(r.month, r.responses, round(r.positive, 2), round(r.negative, 2), r.nps, r.nps_now) for r in got] == [
        ("2021-01", 2, 0.0, 50.0, -50, 0), ("2021-03", 3, 33.33, 33.33, 0, 0)]


def test_no_versions_give_no_figures(spark):
    none = versions([_nps(spark, [])], "id", "created_at", ["score"])
    assert none.count() == 0 and nps_at_month_ends(none).count() == 0
