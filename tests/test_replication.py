"""Load strategies over the survey tables, against plain SQL and edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from wharf.operators.loads import CheckFailed, EmptyInput, merge_latest, non_empty, publish
from wharf.plans import nps as reports
from wharf.plans import replication as jobs
from wharf.plans.workspace import new_workspace

REPORT_CASES = [
    (reports.nps_counts, reports.NPS_COUNTS_SQL),
    (reports.nps_summary, reports.NPS_SUMMARY_SQL),
    (reports.nps_daily_trend, reports.NPS_DAILY_TREND_SQL),
    (reports.nps_monthly_trend, reports.NPS_MONTHLY_TREND_SQL),
    (reports.nps_score_distribution, reports.NPS_SCORE_DISTRIBUTION_SQL),
    (reports.filter_day, reports.FILTER_DAY_SQL),
    (reports.latest_version_per_id, reports.LATEST_VERSION_PER_ID_SQL),
    (reports.nps_replication_drift, reports.NPS_REPLICATION_DRIFT_SQL),
    (reports.count_snapshot_rows, reports.COUNT_SNAPSHOT_ROWS_SQL),
]

LOAD_CASES = [
    (jobs.csv_stage_roundtrip, jobs.CSV_STAGE_ROUNDTRIP_SQL),
    (jobs.load_append, jobs.LOAD_APPEND_SQL),
    (jobs.load_full_refresh, jobs.LOAD_FULL_REFRESH_SQL),
    (jobs.load_upsert, jobs.LOAD_UPSERT_SQL),
    (jobs.nps_replicate_append, jobs.NPS_REPLICATE_APPEND_SQL),
    (jobs.nps_replicate_refresh, jobs.NPS_REPLICATE_REFRESH_SQL),
    (jobs.nps_replicate_day_upsert, jobs.NPS_REPLICATE_DAY_UPSERT_SQL),
    (jobs.nps_backfill_range, jobs.NPS_BACKFILL_RANGE_SQL),
    (jobs.table_from_query, jobs.TABLE_FROM_QUERY_SQL),
    (jobs.table_clone, jobs.TABLE_CLONE_SQL),
    (jobs.nps_summary_publish, jobs.NPS_SUMMARY_PUBLISH_SQL),
]


@pytest.mark.parametrize("job,sql", REPORT_CASES, ids=[c[0].__name__ for c in REPORT_CASES])
def test_reports_match_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", LOAD_CASES, ids=[c[0].__name__ for c in LOAD_CASES])
def test_loads_match_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", LOAD_CASES[3:4] + LOAD_CASES[7:8], ids=["load_upsert", "nps_backfill_range"])
def test_loads_on_dirty_copy(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def _nps(spark, rows):
    return spark.createDataFrame(rows, "id BIGINT, created_at TIMESTAMP_NTZ, score INT")


T = dt.datetime


def test_summary_rounds_half_to_even(spark):
    from wharf.operators.nps import nps_summary

    cases = {(10, 9, 7): 67, (10, 7, 7, 7, 7, 7, 7, 7): 12, (0, 6): -100}
    for scores, expected in cases.items():
        df = _nps(spark, [(i, T(2021, 12, 27), s) for i, s in enumerate(scores)])
        assert nps_summary(df).first().nps == expected


def test_summary_counts_null_scores(spark):
    from wharf.operators.nps import nps_summary

    scores = [10, 9, 9, 7, 6, 0, None]
    row = nps_summary(_nps(spark, [(i, T(2021, 12, 27), s) for i, s in enumerate(scores)])).first()
    assert (round(row.positive, 4), round(row.negative, 4), row.nps) == (42.8571, 28.5714, 14)


def test_summary_of_nothing_fails(spark):
    from wharf.operators.nps import nps_summary

    with pytest.raises(Exception):
        nps_summary(_nps(spark, [])).collect()


def test_upsert_version_and_ties(spark):
    target = _nps(spark, [(2, T(2021, 12, 27, 12), 9), (2, T(2021, 12, 27, 12), 9), (5, None, 3)])
    later = _nps(spark, [(2, T(2021, 12, 28), 1)])
    equal = _nps(spark, [(2, T(2021, 12, 27, 12), 1)])
    earlier = _nps(spark, [(2, T(2021, 12, 26), 1), (5, None, None)])
    order = [F.col("score").desc_nulls_last()]
    def pick(b):
        return {r.id: r.score for r in merge_latest(target, b, ["id"], "created_at", order).collect()}

    assert pick(later)[2] == 1
    assert pick(equal)[2] == 1
    got = pick(earlier)
    assert got[2] == 9 and got[5] is None


def test_publish_keeps_old_rows_on_failure(spark):
    ws = new_workspace(spark, "publish_failure")
    table, root = ws.table("t"), ws.table_root("t")
    publish(_nps(spark, [(1, T(2021, 1, 1), 5)]), table, root)
    with pytest.raises(EmptyInput):
        publish(_nps(spark, []), table, root, checks=[non_empty()])
    bad = _nps(spark, [(1, T(2021, 1, 1), 5)]).withColumn("score", F.lit(1) / F.lit(0))
    with pytest.raises(Exception):
        publish(bad.select("id", "created_at", F.col("score").cast("int")), table, root)
    assert [tuple(r) for r in spark.table(table).collect()] == [(1, T(2021, 1, 1), 5)]


def test_refresh_and_upsert_are_idempotent(spark, sf0001):
    from wharf.operators.loads import upsert

    ws = new_workspace(spark, "idempotent")
    table = jobs.seed_target(spark, sf0001, ws)
    src = jobs.production_responses(spark, sf0001)
    order = [F.col("score").desc_nulls_last()]
    upsert(src, table, ws.table_root("nps"), ["id"], "created_at", order)
    once = sorted(tuple(r) for r in spark.table(table).collect())
    upsert(src, table, ws.table_root("nps"), ["id"], "created_at", order)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == once


def test_backfill_equals_daily_runs(spark, sf0001):
    from wharf.functions.dates import on_days
    from wharf.operators.loads import upsert

    order = [F.col("score").desc_nulls_last()]
    ws = new_workspace(spark, "daily_runs")
    table = jobs.seed_target(spark, sf0001, ws)
    src = jobs.production_responses(spark, sf0001)
    day = dt.date(2021, 10, 1)
    while day <= dt.date(2021, 10, 10):
        upsert(src.where(on_days("created_at", day)), table, ws.table_root("nps"), ["id"], "created_at", order)
        day += dt.timedelta(days=1)
    daily = sorted(tuple(r) for r in spark.table(table).collect())
    ranged = jobs.nps_backfill_range(spark, sf0001, "2021-10-01", "2021-10-10")
    assert sorted(tuple(r) for r in ranged.collect()) == daily


def test_stage_keeps_nulls_and_microseconds(spark):
    ws = new_workspace(spark, "stage_edges")
    rows = [(1, T(2021, 12, 27, 23, 59, 59, 999999), None), (2, None, 7), (3, T(2021, 12, 28), -1)]
    back = jobs.through_stage(_nps(spark, rows), ws)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_count_snapshot_rows_fails_on_empty(spark, sf001):
    with pytest.raises(Exception):
        reports.count_snapshot_rows(spark, sf001, "1999-01-01", "1999-01-02").collect()


def test_check_failed_is_raised(spark):
    from wharf.operators.loads import max_chars

    ws = new_workspace(spark, "widths")
    df = spark.createDataFrame([("x" * 33, "F")], "name STRING, gender STRING")
    with pytest.raises(CheckFailed):
        publish(df, ws.table("ng"), ws.table_root("ng"), checks=[max_chars("name", 32)])
    assert not spark.catalog.tableExists(ws.table("ng"))


def test_bucketed_upsert_matches_general_and_skips_target_shuffle(spark, sf001):
    from wharf.operators.loads import bucket_spec, upsert
    from wharf.operators.nps import newest_version

    order = [F.col("score").desc_nulls_last()]
    ws = new_workspace(spark, "bucketed")
    table, root = ws.table("nps"), ws.table_root("nps")
    publish(newest_version(jobs.warehouse_copy(spark, sf001)), table, root, buckets=(8, ["id"]))
    assert bucket_spec(spark, table) == (8, ["id"])
    src = jobs.production_responses(spark, sf001)
    days = [("2021-10-01", "2021-10-10"), ("2021-10-05", "2021-12-31"), ("2021-01-01", "2022-12-31")]
    from wharf.functions.dates import on_days

    for first, last in days:
        upsert(src.where(on_days("created_at", first, last)), table, root, ["id"], "created_at", order)
    upsert(src, table, root, ["id"], "created_at", order)
    assert bucket_spec(spark, table) == (8, ["id"])
    general = merge_latest(jobs.warehouse_copy(spark, sf001), src, ["id"], "created_at", order)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == sorted(tuple(r) for r in general.collect())

    from wharf.operators.loads import merge_into_unique

    plan = merge_into_unique(spark.table(table), src, ["id"], "created_at", order, 8)._jdf.queryExecution()
    text = plan.executedPlan().toString()
    target_scan = [line for line in text.split("\n") if "Bucketed: true" in line]
    assert target_scan, text
    # The join's target side is a bare bucketed scan: every shuffle in the plan is on the batch.
    after_join = text.split("SortMergeJoin")[1]
    target_side = after_join.split("Bucketed: true")[0]
    assert "Exchange" not in target_side, text
    assert 1 <= text.count("Exchange hashpartitioning") <= 2, text


def test_merge_into_unique_version_rules(spark):
    from wharf.operators.loads import merge_into_unique

    target = _nps(spark, [(1, T(2021, 1, 2), 5), (2, T(2021, 1, 2), 5), (3, None, 5), (4, T(2021, 1, 1), 5)])
    batch = _nps(spark, [(1, T(2021, 1, 1), 9), (2, T(2021, 1, 2), 9), (3, None, 9), (4, None, 9), (5, None, 9),
                         (5, T(2020, 1, 1), 1)])
    got = {r.id: r.score for r in merge_into_unique(target, batch, ["id"], "created_at", [F.col("score").desc_nulls_last()]).collect()}
    assert got == {1: 5, 2: 9, 3: 9, 4: 5, 5: 1}


def test_upsert_independent_of_partitioning(spark, sf0001):
    order = [F.col("score").desc_nulls_last()]
    src, loaded = jobs.production_responses(spark, sf0001), jobs.warehouse_copy(spark, sf0001)
    results = []
    for n in ("3", "8", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            merged = merge_latest(loaded.repartition(int(n)), src.repartition(5), ["id"], "created_at", order)
            results.append(sorted(tuple(r) for r in merged.collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1] == results[2]


def _brute_force_merge(target, batch):
    """Newest row per id in plain Python: version (NULL lowest), then batch, then score (NULL last)."""
    best = {}
    for src_rank, rows in ((0, target), (1, batch)):
        for row in rows:
            i, ts, score = row
            key = (ts is not None, ts or T.min, src_rank, score is not None, score if score is not None else 0)
            if i not in best or key > best[i][0]:
                best[i] = (key, row)
    return sorted(row for _, row in best.values())


def test_merge_matches_brute_force(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st
    from wharf.operators.loads import merge_into_unique
    from wharf.operators.nps import newest_version

    times = st.one_of(st.none(), st.sampled_from([T(2021, 1, 1), T(2021, 1, 2), T(2021, 1, 3)]))
    scores = st.one_of(st.none(), st.integers(-1, 11))
    rows = st.lists(st.tuples(st.integers(1, 6), times, scores), max_size=12)
    order = [F.col("score").desc_nulls_last()]

    @settings(max_examples=15, deadline=None)
    @given(rows, rows)
    def check(target, batch):
        expected = _brute_force_merge(target, batch)
        got = merge_latest(_nps(spark, target), _nps(spark, batch), ["id"], "created_at", order).collect()
        assert sorted(tuple(r) for r in got) == expected
        unique = newest_version(_nps(spark, target))
        joined = merge_into_unique(unique, _nps(spark, batch), ["id"], "created_at", order).collect()
        assert sorted(tuple(r) for r in joined) == expected

    check()


def test_require_rows_counts_or_refuses(spark):
    from wharf.operators.loads import require_rows

    assert require_rows(_nps(spark, [(1, T(2021, 1, 1), 5), (1, T(2021, 1, 1), 5)])) == 2
    with pytest.raises(EmptyInput):
        require_rows(_nps(spark, []))


def test_publish_keeps_earlier_versions_readable(spark):
    ws = new_workspace(spark, "versions")
    table, root = ws.table("t"), ws.table_root("t")
    first = publish(_nps(spark, [(1, T(2021, 1, 1), 5)]), table, root)
    second = publish(_nps(spark, [(2, T(2021, 1, 2), 6)]), table, root)
    assert first != second
    assert [r.id for r in spark.read.parquet(first).collect()] == [1]
    assert [r.id for r in spark.table(table).collect()] == [2]


def test_trends_group_null_times_together(spark):
    from wharf.operators.nps import nps_trend

    rows = [(1, None, 10), (2, None, 3), (3, T(2021, 12, 27, 8), 9), (4, T(2021, 12, 27, 20), None)]
    day = {r.day: (r.responses, r.nps) for r in nps_trend(_nps(spark, rows), "day").collect()}
    assert day == {None: (2, 0), dt.date(2021, 12, 27): (2, 50)}
    month = {r.month: r.responses for r in nps_trend(_nps(spark, rows), "month").collect()}
    assert month == {None: 2, "2021-12": 2}


def test_drift_statuses_small(spark):
    from wharf.operators.nps import replication_drift

    source = _nps(spark, [(1, T(2021, 1, 1), 5), (2, T(2021, 1, 2), 5), (3, T(2021, 1, 1), 5), (4, None, 5),
                          (5, T(2021, 1, 1), None), (6, T(2021, 1, 1), 5)])
    target = _nps(spark, [(2, T(2021, 1, 1), 5), (3, T(2021, 1, 2), 5), (4, T(2021, 1, 1), 5), (5, T(2021, 1, 1), 7),
                          (6, T(2021, 1, 1), 5), (6, T(2021, 1, 1), 5), (7, T(2021, 1, 1), 1)])
    got = {r.id: r.status for r in replication_drift(source, target).collect()}
    assert got == {1: "missing", 2: "stale", 3: "ahead", 4: "ahead", 5: "conflict", 7: "deleted"}


def test_newest_version_ranks_null_times_last(spark):
    from wharf.operators.nps import newest_version

    rows = [(1, None, 9), (1, T(2021, 1, 1), 3), (2, T(2021, 1, 1), None), (2, T(2021, 1, 1), 4)]
    got = {r.id: (r.created_at, r.score) for r in newest_version(_nps(spark, rows)).collect()}
    assert got == {1: (T(2021, 1, 1), 3), 2: (T(2021, 1, 1), 4)}


def test_a_stage_holds_one_export_and_a_failed_one_keeps_it(spark):
    import os

    ws = new_workspace(spark, "stage_cleared")
    stage = ws.folder("stage")
    for score in (1, 2):
        rows = [(1, T(2021, 1, 1), score)]
        assert [tuple(r) for r in jobs.through_stage(_nps(spark, rows), ws).collect()] == rows
        kept = os.listdir(stage.removeprefix("file:"))
        assert len(kept) == 1
    failing = _nps(spark, rows).selectExpr("id", "created_at", "1 div (score - 2) AS score")
    with pytest.raises(Exception):
        jobs.through_stage(failing, ws)
    assert kept[0] in os.listdir(stage.removeprefix("file:"))


def test_only_folders_of_this_run_are_removed(spark, tmp_path):
    from wharf.storage import new_folder, remove_folder

    other, own = str(tmp_path / "other"), new_folder(str(tmp_path), "own")
    for folder in (other, own):
        spark.range(1).write.parquet(folder)
    assert (remove_folder(spark, other), remove_folder(spark, own), remove_folder(spark, own)) == (False, True, False)
    assert [p.name for p in tmp_path.iterdir()] == ["other"]
