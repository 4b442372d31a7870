"""Streaming jobs: restarts resume, replays change nothing, results equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from wharf.operators.loads import create_table, merge_latest, publish, read_published
from wharf.operators.nps import nps_summary
from wharf.operators.sessions import active_users
from wharf.plans.workspace import new_workspace
from wharf.streaming.forecast import current_forecast, start_forecast_refresh_stream, start_forecast_upsert_stream
from wharf.streaming.nps import start_nps_summary_stream, start_nps_upsert_stream
from wharf.streaming.sessions import start_mau_stream

T = dt.datetime


def _day(dt_s, d):
    return {"dt": dt_s, "temp": {"day": d, "min": d - 1, "max": d + 1}}


def _payloads(spark, rows):
    return spark.createDataFrame(
        rows, "payload_id BIGINT, location_id BIGINT, fetched_at TIMESTAMP_NTZ, arrived_at TIMESTAMP_NTZ, body STRING"
    )


# Payload A is fetched first but lands after B; C is an API error body made up for the test.
A = (1, 7, T(2021, 12, 1), T(2021, 12, 3), json.dumps({"daily": [_day(1638327600, 1.0), _day(1638414000, 4.0), _day(1638500400, 6.0)]}))
B = (2, 7, T(2021, 12, 2), T(2021, 12, 2), json.dumps({"daily": [_day(1638414000, 9.0), _day(1638500400, 6.5), _day(1638586800, 2.0)]}))
C = (3, 7, T(2021, 12, 4), T(2021, 12, 4), '{"cod": 401, "message": "Invalid API key"}')


def _run(start):
    q = start()
    q.awaitTermination()
    assert q.exception() is None


def test_forecast_upsert_stream_restart_and_replay(spark):
    ws = new_workspace(spark, "stream_upsert")
    landing, ck, quarantine = ws.folder("landing"), ws.folder("ck"), ws.folder("q")
    table, root = ws.table("wf"), ws.table_root("wf")

    def start():
        return start_forecast_upsert_stream(spark, landing, ck, quarantine, table, root, max_files_per_trigger=1)

    for batch in ([B], [A, C], [B]):
        _payloads(spark, batch).coalesce(1).write.mode("append").parquet(landing)
        _run(start)
    got = {(r.date.isoformat(), r.temp, r.created_at) for r in read_published(spark, table).collect()}
    assert got == {("2021-12-02", 4.0, T(2021, 12, 1)), ("2021-12-03", 6.5, T(2021, 12, 2)), ("2021-12-04", 2.0, T(2021, 12, 2))}
    assert spark.read.parquet(quarantine).select("payload_id").distinct().collect()[0][0] == 3


def test_forecast_refresh_stream_ignores_late_older_payload(spark):
    ws = new_workspace(spark, "stream_refresh")
    landing, ck, quarantine = ws.folder("landing"), ws.folder("ck"), ws.folder("q")
    table, root = ws.table("wf"), ws.table_root("wf")

    def start():
        return start_forecast_refresh_stream(spark, landing, ck, quarantine, table, root)

    for batch in ([B], [A], [C], [B]):
        _payloads(spark, batch).coalesce(1).write.mode("append").parquet(landing)
        _run(start)
    got = sorted((r.date.isoformat(), r.temp, r.payload_id) for r in read_published(spark, table).collect())
    assert got == [("2021-12-03", 6.5, 2), ("2021-12-04", 2.0, 2)]

    # The newest payload has only the day that is never loaded, and an older one lands after it.
    one_day = (4, 7, T(2021, 12, 5), T(2021, 12, 5), json.dumps({"daily": [_day(1638673200, 3.0)]}))
    for batch in ([one_day], [A]):
        _payloads(spark, batch).coalesce(1).write.mode("append").parquet(landing)
        _run(start)
        assert current_forecast(spark, table).count() == 0


def _nps(spark, rows):
    return spark.createDataFrame(rows, "id BIGINT, created_at TIMESTAMP_NTZ, score INT")


ROWS = [(1, T(2021, 12, 27), 10), (2, T(2021, 12, 27, 12), 9), (3, None, None), (4, T(2021, 12, 28), 0),
        (5, T(2021, 12, 29), 7), (6, T(2021, 12, 30), 11)]
TARGET = [(2, T(2021, 12, 27, 12), 1), (2, T(2021, 12, 27, 12), 1), (5, T(2021, 12, 30), 3), (9, T(2021, 1, 1), 8)]


def test_nps_upsert_stream_equals_batch_upsert(spark):
    ws = new_workspace(spark, "nps_stream")
    table, root = ws.table("nps"), ws.table_root("nps")
    publish(_nps(spark, TARGET), table, root)
    landing, ck = ws.folder("landing"), ws.folder("ck")

    def start():
        return start_nps_upsert_stream(spark, landing, ck, table, root, max_files_per_trigger=1)

    for chunk in (ROWS[3:], ROWS[:3], ROWS[3:]):
        _nps(spark, chunk).coalesce(1).write.mode("append").parquet(landing)
        _run(start)
    expected = merge_latest(_nps(spark, TARGET), _nps(spark, ROWS), ["id"], "created_at", [F.col("score").desc_nulls_last()])
    assert sorted(tuple(r) for r in read_published(spark, table).collect()) == sorted(tuple(r) for r in expected.collect())


def test_nps_summary_stream_counts_each_row_once(spark):
    ws = new_workspace(spark, "summary_stream")
    table, root = ws.table("s"), ws.table_root("s")
    landing, ck = ws.folder("landing"), ws.folder("ck")
    for chunk in (ROWS[:2], ROWS[2:4], ROWS[4:]):
        _nps(spark, chunk).coalesce(1).write.mode("append").parquet(landing)
        _run(lambda: start_nps_summary_stream(spark, landing, ck, table, root))
    assert tuple(read_published(spark, table).first()) == tuple(nps_summary(_nps(spark, ROWS)).first())


def test_mau_stream_counts_late_rows_in_their_month(spark):
    ws = new_workspace(spark, "mau_stream")
    sessions = spark.createDataFrame(
        [(1, "s1", "web"), (2, "s2", "ads"), (1, "s3", "web"), (None, "s4", "web"), (3, None, "ads")],
        "userid BIGINT, sessionid STRING, channel STRING",
    )
    times = [("s1", T(2021, 11, 30)), ("s2", T(2021, 12, 1)), ("s3", T(2021, 12, 2)), ("s4", None), (None, T(2021, 12, 3))]
    late = [("s2", T(2021, 11, 20)), ("s1", T(2021, 11, 30))]
    table, root = ws.table("mau"), ws.table_root("mau")
    create_table(spark, table, "date STRING, user_count BIGINT", root)
    landing, ck = ws.folder("landing"), ws.folder("ck")
    for chunk in (times, late):
        spark.createDataFrame(chunk, "sessionid STRING, ts TIMESTAMP_NTZ").coalesce(1).write.mode("append").parquet(landing)
        _run(lambda: start_mau_stream(spark, landing, sessions, ck, table, root))
    all_times = spark.createDataFrame(times + late, "sessionid STRING, ts TIMESTAMP_NTZ")
    expected = sorted((r.date or "", r.user_count) for r in active_users(sessions, all_times).collect())
    got = sorted((r.date or "", r.user_count) for r in read_published(spark, table).collect())
    assert got == expected == [("", 0), ("2021-11", 2), ("2021-12", 2)]


def test_mau_stream_with_session_index(spark):
    from wharf.streaming.sessions import build_session_index

    ws = new_workspace(spark, "mau_index")
    sessions = spark.createDataFrame(
        [(1, "s1", "web"), (1, "s1", "ads"), (2, "s2", "web"), (None, "s3", "web"), (5, None, "web")],
        "userid BIGINT, sessionid STRING, channel STRING",
    )
    build_session_index(sessions, ws.table("idx"), ws.table_root("idx"), buckets=4)
    from wharf.operators.loads import bucket_spec

    assert bucket_spec(spark, ws.table("idx")) == (4, ["sessionid"])
    table, root = ws.table("mau"), ws.table_root("mau")
    create_table(spark, table, "date STRING, user_count BIGINT", root)
    landing, ck = ws.folder("landing"), ws.folder("ck")
    rows = [("s1", T(2021, 5, 1)), ("s2", T(2021, 5, 2)), ("s3", T(2021, 6, 1)), (None, T(2021, 6, 2))]
    spark.createDataFrame(rows, "sessionid STRING, ts TIMESTAMP_NTZ").write.mode("append").parquet(landing)
    _run(lambda: start_mau_stream(spark, landing, spark.table(ws.table("idx")), ck, table, root))
    assert sorted(tuple(r) for r in read_published(spark, table).collect()) == [("2021-05", 2), ("2021-06", 0)]


def test_nps_upsert_stream_creates_an_absent_target(spark):
    ws = new_workspace(spark, "nps_stream_new")
    table, root = ws.table("nps"), ws.table_root("nps")
    landing, ck = ws.folder("landing"), ws.folder("ck")
    _nps(spark, ROWS).coalesce(1).write.mode("append").parquet(landing)
    _run(lambda: start_nps_upsert_stream(spark, landing, ck, table, root))
    assert sorted(tuple(r) for r in read_published(spark, table).collect()) == sorted(ROWS)


def test_corrections_stream_counts_each_response_by_its_newest_version(spark):
    from wharf.streaming.nps import start_nps_corrections_stream

    ws = new_workspace(spark, "corrections")
    table, root = ws.table("s"), ws.table_root("s")
    copies, production = ws.folder("copies"), ws.folder("production")
    landed = {copies: [], production: []}

    def land(folder, *rows):
        other = production if folder == copies else copies
        _nps(spark, list(rows)).coalesce(1).write.mode("append").parquet(folder)
        _nps(spark, []).coalesce(1).write.mode("append").parquet(other)
        _run(lambda: start_nps_corrections_stream(spark, copies, production, ws.folder("ck"), table, root, ids_per_range=3))
        landed[folder] += rows
        got = [(r.responses, r.nps) for r in read_published(spark, table).collect()]
        # The same by a plain loop over everything landed so far.
        newest = {}
        for from_production, where in enumerate((copies, production)):
            for i, at, score in landed[where]:
                rank = (at or T.min, from_production, -99 if score is None else score)
                newest[i] = max(newest.get(i, rank), rank)
        scores = [rank[2] for rank in newest.values()]
        up, down = sum(s >= 9 for s in scores), sum(-99 < s <= 6 for s in scores)
        assert got == ([(len(scores), round(100 * (up - down) / len(scores)))] if scores else [])

    land(copies)
    land(production, *ROWS)
    land(copies, *TARGET)
    land(production, *ROWS)
    land(production, (1, T(2021, 12, 28), 3), (4, T(2021, 12, 1), 10))
    files = set(spark.table(f"{table}_responses").inputFiles())
    land(production, (1, T(2021, 12, 28), 3), (4, T(2021, 12, 1), 10))
    assert set(spark.table(f"{table}_responses").inputFiles()) == files


def test_upsert_stream_rewrites_only_changed_ranges_of_ids(spark):
    from wharf.plans.replication import IDS_PER_RANGE, seed_ranges

    ws = new_workspace(spark, "nps_ranges")
    far = IDS_PER_RANGE * 3 + 1
    _nps(spark, [(1, T(2021, 1, 1), 5), (far, T(2021, 1, 1), 5)]).write.parquet(ws.folder("raw/nps_loaded.parquet"))
    table = seed_ranges(spark, ws.folder("raw"), ws)
    old = set(spark.table(table).where("id_range = 0").inputFiles())
    _nps(spark, [(far, T(2021, 1, 1), 7), (1, T(2020, 1, 1), 9)]).write.parquet(ws.folder("landing"))
    _run(lambda: start_nps_upsert_stream(spark, ws.folder("landing"), ws.folder("ck"), table, ws.table_root("nps")))
    got = read_published(spark, table)
    assert sorted((r.id, r.score) for r in got.collect()) == [(1, 5), (far, 7)]
    assert set(got.where("id_range = 0").inputFiles()) == old
